"""Training: one step against brute-force gradients, streamed shards against shards
trained alone, reproducibility and held-out accuracy on made-up separable data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from embag.functions.ngrams import numpy_ngram_ids
from embag.operators import training
from embag.operators.model import ModelSpec, forward, score_features
from embag.sources.model_bundle import ModelBundle, load_model_bundle, save_model_bundle
from embag.sources.model_store import ModelSource, load_arrays, save_arrays

SPEC = ModelSpec(n_words=7, n_classes=3, embed_dim=3, hidden_size=4, ngram_size=5, max_len=4)


def _loss(model, words, y):
    bigram, trigram = numpy_ngram_ids(words, SPEC.ngram_size)
    _, logits = forward(model, words, bigram, trigram)
    mx = logits.max(axis=1, keepdims=True)
    lse = np.log(np.exp(logits - mx).sum(axis=1)) + mx[:, 0]
    return float(np.mean(lse - logits[np.arange(len(y)), y]))


def _rows_of(result: pa.Table) -> dict:
    out = {}
    for r in result.to_pylist():
        if r["kind"] == "w":
            out[(r["tensor"], r["row"])] = (np.asarray(r["vec"], dtype=np.float32), r["weight"])
    return out


def _feed_table(y, words):
    return pa.table({"label_id": pa.array(y, pa.int64()), "word_ids": pa.array([list(w) for w in words])})


def test_first_step_follows_the_brute_force_gradient():
    model = {t: a.astype(np.float64) for t, a in training.init_weights(SPEC, 3).items()}
    words = np.array([[2, 3, 0, 0], [4, 2, 5, 0], [6, 6, 6, 1]], dtype=np.int64)
    y = np.array([0, 2, 1])
    s = training.TrainSettings(batch_size=8, dropout=0.0, learning_rate=0.01)
    result = _rows_of(training.train_shard({t: a.astype(np.float32) for t, a in model.items()},
                                           _feed_table(y, words), SPEC, s, 0, 0))
    h = 1e-6
    checked = 0
    for t, a in model.items():
        for r in range(a.shape[0]):
            for c in range(a.shape[1]):
                up = {k: v.copy() for k, v in model.items()}
                dn = {k: v.copy() for k, v in model.items()}
                up[t][r, c] += h
                dn[t][r, c] -= h
                g = (_loss(up, words, y) - _loss(dn, words, y)) / (2 * h)
                if (t, r) not in result:
                    assert abs(g) < 1e-9, (t, r, c, g)
                    continue
                delta = float(result[(t, r)][0][c]) - float(np.float32(a[r, c]))
                if t == 0 and r == 0:
                    assert delta == 0.0
                elif abs(g) > 1e-4:
                    # Adam's first step moves every element by about lr against its gradient.
                    assert np.sign(delta) == -np.sign(g), (t, r, c, g, delta)
                    assert abs(abs(delta) - s.learning_rate) < 1e-4
                    checked += 1
    assert checked > 40


def test_use_counts_are_row_reads():
    model = training.init_weights(SPEC, 1)
    words = np.array([[2, 2, 0, 0], [3, 0, 0, 0]], dtype=np.int64)
    result = _rows_of(training.train_shard(model, _feed_table([0, 1], words), SPEC,
                                           training.TrainSettings(batch_size=1), 0, 0))
    assert result[(0, 2)][1] == 2.0 and result[(0, 0)][1] == 5.0 and result[(0, 3)][1] == 1.0
    assert result[(3, 0)][1] == 2.0


def test_streamed_batches_train_like_one_table():
    rng = np.random.default_rng(5)
    model = training.init_weights(SPEC, 2)
    s = training.TrainSettings(batch_size=3, dropout=0.5, seed=9)
    n = 17
    y = rng.integers(0, 3, n)
    words = rng.integers(0, 7, (n, 4))
    table = pa.table({"label_id": pa.array(y, pa.int64()),
                      "word_ids": pa.array([list(map(int, w)) for w in words], pa.list_(pa.int32()))})
    # Uneven Arrow batches (one empty): mini-batches cut across them.
    batches = [table.slice(0, 4).to_batches()[0], pa.RecordBatch.from_pylist([], schema=table.schema),
               table.slice(4, 9).to_batches()[0], table.slice(13).to_batches()[0]]
    streamed = pa.Table.from_batches(list(training.train_stream(lambda: model, iter(batches), SPEC, s, 1, 6)))
    alone = training.train_shard(model, _feed_table(y, words), SPEC, s, 1, 6)
    assert streamed.to_pylist() == alone.to_pylist()
    steps = [r["step"] for r in streamed.to_pylist() if r["kind"] == "l"]
    assert steps == [0, 1, 2, 3, 4, 5]
    assert list(training.train_stream(lambda: model, iter([]), SPEC, s, 1, 6)) == []


def _separable(spark, n, seed):
    """Made-up samples: the class is the word block the text draws from (ids 2-3, 4-5
    or 6-7 for classes 0, 1 and 2), padded to the sample length."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = int(rng.integers(0, 3))
        k = int(rng.integers(1, 5))
        ids = [int(2 + 2 * c + rng.integers(0, 2)) for _ in range(k)] + [0] * (4 - k)
        rows.append((seed * 100000 + i, c, ids))
    return spark.createDataFrame(rows, "row_id bigint, label_id bigint, word_ids array<bigint>")


def _with_ngrams(df, spec):
    from embag.functions.ngrams import bigram_hash, trigram_hash

    return df.withColumn("bigram_ids", bigram_hash("word_ids", spec.ngram_size)).withColumn(
        "trigram_ids", trigram_hash("word_ids", spec.ngram_size))


@pytest.fixture(scope="module")
def small_spec():
    return ModelSpec(n_words=8, n_classes=3, embed_dim=8, hidden_size=8, ngram_size=11, max_len=4)


def test_fit_is_reproducible_and_learns(spark, tmp_path, small_spec):
    train = _with_ngrams(_separable(spark, 600, 1), small_spec)
    validation = _with_ngrams(_separable(spark, 90, 2), small_spec)
    held_out = _with_ngrams(_separable(spark, 300, 3), small_spec)
    s = training.TrainSettings(epochs=4, batch_size=16, learning_rate=0.05, dropout=0.1, seed=4,
                               shard_rows=200, round_shards=3)
    first = training.fit(train, validation, small_spec, s, str(tmp_path / "a"))
    again = training.fit(train, validation, small_spec, s, str(tmp_path / "b"))
    a = load_arrays(first.best_dir)
    b = load_arrays(again.best_dir)
    assert first.best_epoch == again.best_epoch
    for t in a:
        assert np.array_equal(a[t], b[t])
    assert len(first.history) == 4
    # Only the best and the last epoch's arrays stay in the work folder.
    kept = sorted(p.name for p in (tmp_path / "a").glob("model-*"))
    assert f"model-{first.best_epoch}-0" in kept and set(kept) <= {f"model-{first.best_epoch}-0", "model-3-0"}
    assert first.step_losses.select("shard").distinct().count() == 3
    scored = score_features(held_out, ModelSource(array_folder=first.best_dir), small_spec, ["label_id"])
    acc = scored.select((F.array_position("logits", F.array_max("logits")) - 1 == F.col("label_id"))
                        .cast("double").alias("hit")).agg(F.avg("hit")).first()[0]
    assert acc > 0.9


def test_rounds_bound_a_shard_and_learn(spark, tmp_path, small_spec):
    assert training.deal_sizes(0, training.TrainSettings()) == (1, 1)
    assert training.deal_sizes(10**9, training.TrainSettings()) == (782, 64)
    train, held_out = (_with_ngrams(_separable(spark, n, seed), small_spec) for n, seed in ((900, 1), (300, 3)))
    s = training.TrainSettings(epochs=2, batch_size=16, learning_rate=0.05, dropout=0.1, shard_rows=100, round_shards=2)
    found = training.fit(train, None, small_spec, s, str(tmp_path / "rounds"))
    steps = found.step_losses.groupBy("epoch", "round", "shard").agg((F.max("step") + 1).alias("n")).collect()
    # Nine shards of about 100 rows in rounds of two: no task had more than a few rows extra.
    assert len(steps) == 2 * 5 * 2 and max(r.n for r in steps) <= 10
    assert training.validation_loss(ModelSource(array_folder=found.best_dir), held_out, small_spec) < 0.5
    assert not list((tmp_path / "rounds").glob("dealt-*"))


def test_tasks_average_their_shards(spark, tmp_path, small_spec):
    train = _with_ngrams(_separable(spark, 600, 1), small_spec)
    s = training.TrainSettings(batch_size=16, learning_rate=0.05, seed=4, shard_rows=100)
    found = {}
    for tasks in (2, 6):
        result = training.fit(train, None, small_spec, training.with_settings(s, round_tasks=tasks), str(tmp_path / str(tasks)))
        assert result.step_losses.select("shard").distinct().count() == 6
        found[tasks] = load_arrays(result.best_dir)
    for t in found[2]:
        assert np.allclose(found[2][t], found[6][t], atol=1e-5)


def test_a_task_stores_one_set_of_rows():
    rng = np.random.default_rng(5)
    model, s = training.init_weights(SPEC, 2), training.TrainSettings(batch_size=3, seed=9)
    words, shard = rng.integers(0, 7, (40, 4)), np.repeat([0, 2, 5], [10, 17, 13])
    batch = pa.RecordBatch.from_pydict({"shard": pa.array(shard, pa.int32()), "label_id": pa.array(rng.integers(0, 3, 40)),
                                        "word_ids": pa.array(words.tolist(), pa.list_(pa.int32()))})
    together = _rows_of(pa.Table.from_batches(list(training.train_shards(lambda: model, [batch.slice(0, 12), batch.slice(12)], SPEC, s, 1))))
    apart = [_rows_of(training.train_shard(model, pa.Table.from_batches([batch.filter(pa.array(shard == k))]), SPEC, s, 1, k)) for k in (0, 2, 5)]
    for key, (vec, weight) in together.items():
        own = [a[key] for a in apart if key in a]
        assert weight == sum(w for _, w in own)
        assert np.allclose(vec, sum(v * w for v, w in own) / weight, atol=1e-6)


def test_tasks_store_their_rows_whole_and_once(spark, tmp_path):
    models = [training.init_weights(SPEC, seed) for seed in (1, 2)]
    row = lambda tensor, at, vec, weight: training._block("w", tensor, [at], training._list_of_floats(vec[None]), [weight])
    # The second task is repeated, and a third one failed while it wrote.
    for name, model, weight in (("part-0", models[0], 1.0), ("part-1", models[1], 3.0), ("part-1", models[1], 3.0)):
        training.store_rows([row(0, 2, model[0][2], weight), row(3, 1, model[3][1], weight)], str(tmp_path / "tasks"), name)
    (tmp_path / "tasks" / "_unfinished").write_bytes(b"PAR1")
    training.average_tasks(spark, str(tmp_path / "tasks"), SPEC, str(tmp_path / "mean"))
    found = {(r.tensor, r.row): r.vec for r in spark.read.parquet(str(tmp_path / "mean")).collect()}
    assert found.keys() == {(0, 2), (3, 1)}
    for (t, r), vec in found.items():
        assert np.allclose(vec, (models[0][t][r] + 3 * models[1][t][r]) / 4, atol=1e-6)


def test_no_rows_leave_the_first_model(spark, tmp_path, small_spec):
    none = _with_ngrams(_separable(spark, 3, 1), small_spec).limit(0)
    found = training.fit(none, None, small_spec, training.TrainSettings(seed=3), str(tmp_path / "none"))
    assert found.step_losses is None and np.array_equal(load_arrays(found.best_dir)[3], training.init_weights(small_spec, 3)[3])


def test_rows_beyond_one_block_take_the_same_adam_steps():
    """All rows of a step change as if each was updated alone, also after the arrays have grown."""
    s = training.TrainSettings(learning_rate=0.01)
    rng = np.random.default_rng(5)
    source = rng.standard_normal((5000, 64)).astype(np.float32)
    used = training._UsedRows(source, s)
    m, v, expected = np.zeros(source.shape), np.zeros(source.shape), source.astype(np.float64)
    for step, ids in enumerate([np.arange(0, 900), np.arange(300, 4800, 2), np.arange(100, 5000)], start=1):
        g = rng.standard_normal((len(ids), 64)).astype(np.float32)
        m[ids] = s.beta1 * m[ids] + (1 - s.beta1) * g
        v[ids] = s.beta2 * v[ids] + (1 - s.beta2) * g.astype(np.float64) ** 2
        expected[ids] -= s.learning_rate * (m[ids] / (1 - s.beta1 ** step)) / (np.sqrt(v[ids] / (1 - s.beta2 ** step)) + s.eps)
        slots = used.local(ids)
        used.adam(slots, used.fetch("vals", slots), g, step)
    assert used.n == 5000
    np.testing.assert_allclose(used.vals[:used.n], expected[used.ids[:used.n]], rtol=0, atol=1e-5)


def test_tasks_save_the_trained_weights_themselves(spark, tmp_path):
    """A bundle holds the trained arrays alone, whatever lay in its folder, and no row of them passes through Spark's writer."""
    words = spark.createDataFrame([("[PAD]", 0), ("[UNK]", 1)], "word string, word_id long")
    labels = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "label_id long, label string")
    for seed, spec in ((1, replace(SPEC, ngram_size=50)), (2, SPEC)):
        trained = save_arrays(training.init_weights(spec, seed), str(tmp_path / f"trained-{seed}"))
        bundle = ModelBundle(training.weights_frame(spark, trained, spec), words, labels, spec, array_folder=trained)
        save_model_bundle(bundle, str(tmp_path / "model"))
    saved = load_model_bundle(spark, str(tmp_path / "model"))
    assert saved.weights.count() == sum(rows for rows, _ in SPEC.shapes().values())
    for t, expected in load_arrays(trained).items():
        np.testing.assert_array_equal(saved.model_source().load()[t], expected)
        rows = saved.weights.where(F.col("tensor") == t).orderBy("row").collect()
        np.testing.assert_array_equal(np.array([r.vec for r in rows], np.float32), expected)
    files = [f.name for f in (tmp_path / "model" / "weights").glob("*.parquet")]
    assert sum(name.startswith("block-") for name in files) == len(SPEC.shapes())
