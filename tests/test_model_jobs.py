"""Scoring and metrics: small hand-made cases and a brute-force check of the fixture model."""

import math

import numpy as np
import pytest

from embag.functions import ngrams
from embag.plans import corpus_jobs, model_jobs

SCORED_SCHEMA = "row_id bigint, label_id bigint, pred bigint, logits array<double>, batch_id bigint"


def _scored(spark, labels, preds, batch_size=None):
    rows = []
    for i, (y, p) in enumerate(zip(labels, preds)):
        logits = [0.0] * 3
        logits[p] = 1.0
        rows.append((i, y, p, logits, i // batch_size if batch_size else 0))
    return spark.createDataFrame(rows, SCORED_SCHEMA)


@pytest.mark.parametrize("n,ids,bigram,trigram", [
    (200000, [2, 3, 4, 0], [0, 404, 606, 808], [0, 404, 82214, 123220]),
    (200000, [70000, 99999, 5, 0], [0, 140000, 199798, 1010], [0, 140000, 79798, 160206]),
    (300000, [2, 3, 4, 0], None, [0, 200404, 282214, 223220]),
])
def test_hash_examples(spark, n, ids, bigram, trigram):
    df = spark.createDataFrame([(ids,)], "ids array<bigint>")
    r = df.select(ngrams.bigram_hash("ids", n).alias("b"), ngrams.trigram_hash("ids", n).alias("t")).collect()[0]
    if bigram is not None:
        assert r.b == bigram
    assert r.t == trigram


def _element(t, r, c):
    if t in (4, 6) or (t == 0 and r == 0):
        return 0.0
    return ((((r + 1) * (c + 3) * 7919 + 31 * r * r + 101 * t) % 1009) % 23 - 11) / 16


def test_fixture_logits_match_brute_force(spark, sf_tiny):
    feats = {r.row_id: r for r in corpus_jobs.featurize_corpus(spark, sf_tiny).collect()}
    n_classes = corpus_jobs.build_label_index(spark, sf_tiny).count()
    got = {r.row_id: r.logits for r in model_jobs.dense_logits(spark, sf_tiny).collect()}
    assert set(got) == set(feats)
    w1 = np.array([[_element(3, r, c) for c in range(24)] for r in range(8)])
    w2 = np.array([[_element(5, r, c) for c in range(8)] for r in range(n_classes)])
    for row_id, f in feats.items():
        z = []
        for t, ids in ((0, f.word_ids), (1, f.bigram_ids), (2, f.trigram_ids)):
            z += [sum(_element(t, i, c) for i in ids) / 32 for c in range(8)]
        want = w2 @ np.maximum(w1 @ np.array(z), 0.0)
        assert np.allclose(got[row_id], want, atol=1e-12), row_id


def test_predict_picks_lowest_index_on_ties(spark):
    from embag.functions.logits import argmax

    df = spark.createDataFrame([([0.5, 2.0, 2.0, -1.0],)], "l array<double>")
    assert df.select(argmax("l").alias("p")).collect()[0].p == 1


def test_model_bundle_roundtrip_is_exact(spark, sf_tiny):
    from embag.operators.model import fixture_weights
    from tests.conftest import rows_of_spark

    loaded = model_jobs.model_bundle_roundtrip(spark, sf_tiny)
    spec = model_jobs.fixture_bundle(spark, sf_tiny).spec
    assert loaded.exceptAll(fixture_weights(spark, spec)).count() == 0
    assert loaded.count() == sum(r for r, _ in spec.shapes().values())
    assert rows_of_spark(loaded.where("tensor = 4")) == [(4, 0, tuple([0.0] * 8))]


def test_per_class_f1_mean_equals_macro_f1(spark, sf_tiny):
    pc = model_jobs.per_class_metrics(spark, sf_tiny).toPandas()
    f1 = model_jobs.macro_f1(spark, sf_tiny).collect()[0].f1
    assert math.isclose(pc["f1"].mean(), f1, rel_tol=1e-12)


def test_fixture_arrays_equal_fixture_weights(spark):
    from embag.operators.model import ModelSpec, fixture_arrays, fixture_weights, weights_to_numpy

    spec = ModelSpec(n_words=300, n_classes=5, embed_dim=8, hidden_size=8, ngram_size=500, max_len=32)
    a, b = fixture_arrays(spec), weights_to_numpy(fixture_weights(spark, spec), spec)
    assert all(np.array_equal(a[t], b[t]) for t in a)
