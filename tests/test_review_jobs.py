"""Model reviews against plain Python: changed answers, texts to label, crowded hash tables, sliced models."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from embag.functions.ngrams import BIGRAM_PRIME, TRIGRAM_PRIME
from embag.operators import model
from embag.operators.scoring import logits_of, text_features
from embag.plans import review_jobs
from embag.sources.model_bundle import ModelBundle
from tests.conftest import rows_of_spark


def small_bundle(spark, words, n_classes=3, max_len=4, buckets=50):
    spec = model.ModelSpec(len(words) + 2, n_classes, 5, 8, buckets, max_len)
    vocab = spark.createDataFrame([("[PAD]", 0), ("[UNK]", 1), *((w, i + 2) for i, w in enumerate(words))], "word string, word_id bigint")
    labels = spark.createDataFrame([(i, f"class {i}") for i in range(n_classes)], "label_id bigint, label string")
    return ModelBundle(model.fixture_weights(spark, spec), vocab, labels, spec)


def logits_by_text(bundle, texts):
    rows = bundle.weights.sparkSession.createDataFrame([(t,) for t in texts], "text string").withColumn("key", F.col("text"))
    return {r.key: r.logits for r in logits_of(text_features(rows, bundle.vocab, bundle.spec, "key"), bundle.weights, bundle.spec, ["key"]).collect()}


TEXTS = ["a b c", "b", "c c a", "a b c", "d e", "e", "b a b a b", "a", "a b c"]


def test_changed_answers(spark):
    old, new = small_bundle(spark, "abcde"), small_bundle(spark, "ab", max_len=2, buckets=20)
    rows = spark.createDataFrame([(i, t.split(" ")) for i, t in enumerate(TEXTS)], "request_id bigint, tokens array<string>")
    answer = lambda logits: f"class {logits.index(max(logits))}"
    before, after = ({t: answer(x) for t, x in logits_by_text(b, set(TEXTS)).items()} for b in (old, new))
    pairs, totals = Counter((before[t], after[t]) for t in TEXTS), Counter(before[t] for t in TEXTS)
    expected = sorted(((o, n, k, round(k / totals[o], 6)) for (o, n), k in pairs.items()), key=repr)
    assert rows_of_spark(review_jobs.changed_answers(rows, old, new)) == expected
    assert review_jobs.changed_answers(rows.limit(0), old, new).count() == 0


@pytest.mark.parametrize("k", [2, 100])
def test_least_certain_texts(spark, k):
    bundle = small_bundle(spark, "abcde")
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    labeled = spark.createDataFrame([("b", "x"), ("A", "x"), (None, "x")], "text string, label string")
    expected = []
    for text, n in Counter(TEXTS).items():
        if text != "b":
            logits = logits_by_text(bundle, [text])[text]
            first, second = sorted(range(3), key=lambda i: (-logits[i], i))[:2]
            expected.append((logits[first] - logits[second], -n, text, f"class {first}", f"class {second}"))
    expected = sorted(((t, -n, a, b, round(m, 6)) for m, n, t, a, b in sorted(expected)[:k]), key=repr)
    assert rows_of_spark(review_jobs.least_certain(texts, labeled, bundle, k)) == expected
    assert review_jobs.least_certain(texts, labeled, small_bundle(spark, "ab", n_classes=1), k).count() == 0


def test_hash_crowding(spark):
    rows, max_len = [[2, 3, 4, 5, 9], [], [1, 1, 1], [2, 3, 4, 5, 9], [70000, 4]], 4
    expected = []
    for size in (3, 1000, 200000):
        for kind in ("bigram", "trigram"):
            seen, contexts = Counter(), defaultdict(set)
            for ids in rows:
                for i in range(len(ids[:max_len])):
                    one, two = (ids[i - 1] if i else 0), (ids[i - 2] if i > 1 and kind == "trigram" else 0)
                    bucket = (two * BIGRAM_PRIME * TRIGRAM_PRIME + one * BIGRAM_PRIME) % size
                    seen[bucket] += 1
                    contexts[bucket].add((two, one))
            mixed = sum(n for b, n in seen.items() if len(contexts[b]) > 1) / sum(seen.values())
            expected.append((size, kind, sum(map(len, contexts.values())), len(seen), round(mixed, 6)))
    encoded = spark.createDataFrame([(r,) for r in rows], "word_ids array<bigint>")
    assert rows_of_spark(review_jobs.hash_crowding(encoded, [3, 1000, 200000], max_len)) == sorted(expected, key=repr)
    assert review_jobs.hash_crowding(encoded, [], max_len).count() == 0


def test_slices_equal_the_whole_model(spark):
    bundle = small_bundle(spark, "abcde")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, ""])], "row_id bigint, text string")
    features = text_features(rows, bundle.vocab, bundle.spec, "row_id")
    score = lambda limit: rows_of_spark(logits_of(features, bundle.weights, bundle.spec, ["row_id"], ("pooled", "logits"), limit))
    # Room for two of the five dimensions at a time.
    assert score(2 * 4 * (7 + 50 + 50)) == score(1 << 30)
    with pytest.raises(ValueError):
        score(100)
