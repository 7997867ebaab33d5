"""Data-parallel training of the embedding-bag classifier, in rounds of bounded shards.

An epoch runs as Spark jobs over the featurized training rows:

1. Rows are dealt to rounds and shards by seeded hashes of their key. A shard holds about
   ``shard_rows`` rows and a round at most ``round_shards`` shards, whatever the size of
   the corpus; a larger one has more rounds. Both are settings, so the weights don't
   depend on the cluster.
2. A round's shards are spread over at most ``round_tasks`` partitions (label and word ids
   only; the n-gram ids are recomputed from the word ids in the task), where
   ``sortWithinPartitions`` puts each shard's rows in the epoch's seeded order. ``mapInArrow``
   streams every shard through its own copy of the current model with mini-batch Adam, dropout
   on the pooled vector and cross-entropy loss. A lost executor repeats its shards, no more.
3. After each round the new model is the weighted average of the shard results per
   ``(tensor, row)``: an embedding row is averaged over the shards that used it (weighted
   by use), the dense layers over all shards (weighted by rows). A task averages its own
   shards first, so a round stores one set of rows per task; further tasks each average a
   block of rows over these sets, in the tasks' order. The next round starts from this model.
   Tasks store these rows themselves: passed on as table rows, they would take the JVM
   several times as long to write as the training takes.
4. The validation split is scored with the epoch's last model; the epoch with the lowest
   validation loss is kept, and training stops after ``patience`` epochs without a gain.

The model (fixed by its dimensions, not by the data) lies in the shared job folder. Tasks
make it, update it and read it there; it passes neither through the driver nor through a
JVM heap. Embedding tables use lazy Adam updates: a row's moments change only in steps that
use the row, and the padding row 0 of the word table stays zero.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embag.functions.logits import cross_entropy
from embag.functions.ngrams import numpy_ngram_ids
from embag.operators.model import WEIGHTS_SCHEMA, ModelSpec

EMBEDDING_TENSORS = (0, 1, 2)
DENSE_TENSORS = (3, 4, 5, 6)
# The loss of one step; ``row`` is its shard.
LOSS_SCHEMA = "row bigint, step bigint, loss double"

# Rows of one array that an Adam step works on at once; four such arrays fit in a core's cache.
CACHED_BYTES = 128 << 10
# Weights of one task that an averaging task reads at once.
AVERAGED_BYTES = 8 << 20
# Weights in one file of a saved model.
SAVED_BYTES = 32 << 20
# Vectors in one row group of stored rows. Small ones let an averaging task skip the rows of others.
GROUP_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainSettings:
    epochs: int = 1
    batch_size: int = 64
    dropout: float = 0.5
    learning_rate: float = 0.001
    patience: int = 5
    seed: int = 0
    # Rows trained by one task between two averages.
    shard_rows: int = 20_000
    # Most shards between two averages. Part of the settings, as the weights depend on it; a
    # cluster with fewer task slots trains the same shards in several waves. Very large
    # corpora want wider rounds, as each round waits for its last shard.
    round_shards: int = 64
    # Most tasks that train a round, one shard after the other. What a round stores grows with
    # their number; a cluster with many more task slots wants more of them.
    round_tasks: int = 12
    # Validation rows scored by one task (each scoring task loads the model once).
    validation_rows_per_task: int = 100_000
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8


def init_weights(spec: ModelSpec, seed: int) -> dict[int, np.ndarray]:
    """Seeded initial weights as the usual layer defaults: embeddings N(0, 1) (word row 0
    zero), dense layers and biases uniform in +-1/sqrt(fan_in)."""
    rng = np.random.default_rng(seed)
    shapes = spec.shapes()
    out = {}
    for t in EMBEDDING_TENSORS:
        out[t] = rng.standard_normal(shapes[t], dtype=np.float32)
    out[0][0] = 0.0
    for w, b, fan_in in ((3, 4, 3 * spec.embed_dim), (5, 6, spec.hidden_size)):
        bound = 1.0 / math.sqrt(fan_in)
        out[w] = rng.uniform(-bound, bound, shapes[w]).astype(np.float32)
        out[b] = rng.uniform(-bound, bound, shapes[b]).astype(np.float32)
    return out


def _matrix(col, length: int) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.int64).reshape(-1, length)


class _Adam:
    def __init__(self, shape, s: TrainSettings):
        self.m = np.zeros(shape, dtype=np.float32)
        self.v = np.zeros(shape, dtype=np.float32)
        self.change, self.scale = np.empty(shape, np.float32), np.empty(shape, np.float32)
        self.s = s

    def step(self, w: np.ndarray, g: np.ndarray, t: int) -> None:
        s, change, scale = self.s, self.change, self.scale
        self.m *= s.beta1
        self.m += np.multiply(g, 1 - s.beta1, out=change)
        self.v *= s.beta2
        np.multiply(g, 1 - s.beta2, out=scale)
        scale *= g
        self.v += scale
        np.divide(self.m, 1.0 - s.beta1 ** t, out=change)
        change *= s.learning_rate
        np.divide(self.v, 1.0 - s.beta2 ** t, out=scale)
        np.sqrt(scale, out=scale)
        scale += s.eps
        change /= scale
        w -= change


class _UsedRows:
    """The rows of one embedding table that a shard has read: copied from the starting
    model on first use, with their Adam moments and use counts, in first-use order."""

    def __init__(self, source: np.ndarray, s: TrainSettings):
        self.source, self.s = source, s
        self.slot = np.full(len(source), -1, dtype=np.int64)
        self.n = 0
        # Arrays that every step fills again, as fresh memory costs more than the arithmetic.
        self.kept: dict[str, np.ndarray] = {}
        d = source.shape[1]
        self.vals, self.m, self.v = (np.zeros((1024, d), np.float32) for _ in range(3))
        self.uses, self.ids = np.zeros(1024, np.float64), np.zeros(1024, np.int64)

    def fetch(self, name: str, slots: np.ndarray) -> np.ndarray:
        """The rows ``slots`` of the array ``name``, valid until the next call for it."""
        if len(slots) > len(self.kept.get(name, ())):
            self.kept[name] = np.empty((2 * len(slots), self.source.shape[1]), np.float32)
        return np.take(getattr(self, name), slots, axis=0, out=self.kept[name][:len(slots)], mode="clip")

    def _grow(self, cap: int) -> None:
        """Room for ``cap`` rows. Large arrays are extended where they lie, so few rows are copied."""
        d = self.source.shape[1]
        for arr, shape in ((self.vals, (cap, d)), (self.m, (cap, d)), (self.v, (cap, d)), (self.uses, (cap,)), (self.ids, (cap,))):
            arr.resize(shape, refcheck=False)

    def local(self, ids: np.ndarray) -> np.ndarray:
        """Local slots of distinct ``ids``, copying rows not seen before."""
        loc = self.slot[ids]
        missing = loc < 0
        if missing.any():
            new = ids[missing]
            k = self.n
            if k + len(new) > len(self.vals):
                self._grow(max(2 * len(self.vals), k + len(new)))
            self.vals[k:k + len(new)] = self.source[new]
            self.ids[k:k + len(new)] = new
            self.slot[new] = np.arange(k, k + len(new))
            self.n = k + len(new)
            loc = self.slot[ids]
        return loc

    def adam(self, slots: np.ndarray, vals: np.ndarray, g: np.ndarray, t: int) -> None:
        """Lazy Adam: only the given rows' moments and values change. ``vals`` holds the rows' values;
        it and ``g`` are overwritten.

        Most of a step's time goes into passing over these arrays, so a block of rows takes all
        passes while it lies in the processor's cache.
        """
        size = max(1, CACHED_BYTES // (4 * self.source.shape[1]))
        for low in range(0, len(slots), size):
            block = slice(low, low + size)
            self._adam_block(slots[block], vals[block], g[block], t)

    def _adam_block(self, slots: np.ndarray, vals: np.ndarray, g: np.ndarray, t: int) -> None:
        s = self.s
        m, v = self.fetch("m", slots), self.fetch("v", slots)
        g *= 1 - s.beta1
        m *= s.beta1
        m += g
        g *= g
        g *= (1 - s.beta2) / (1 - s.beta1) ** 2
        v *= s.beta2
        v += g
        self.m[slots] = m
        self.v[slots] = v
        v /= 1.0 - s.beta2 ** t
        np.sqrt(v, out=v)
        v += s.eps
        m *= s.learning_rate / (1.0 - s.beta1 ** t)
        m /= v
        vals -= m
        self.vals[slots] = vals


class ShardTrainer:
    """Mini-batch Adam for one shard on a private copy of the model.

    Rows are fed in their training order; every ``batch_size`` rows make one step and
    :meth:`finish` trains the partial last batch. Embedding rows are copied on first
    use, so memory follows the rows the shard reads, not the tables' size.
    """

    def __init__(self, model: dict[int, np.ndarray], spec: ModelSpec, s: TrainSettings, epoch: int, shard: int):
        self.spec, self.s, self.epoch, self.shard = spec, s, epoch, shard
        self.used = [_UsedRows(model[t], s) for t in EMBEDDING_TENSORS]
        self.dense = {t: np.array(model[t], dtype=np.float32, copy=True) for t in DENSE_TENSORS}
        self.dense_adam = {t: _Adam(self.dense[t].shape, s) for t in DENSE_TENSORS}
        self.rng = np.random.default_rng([s.seed, epoch, shard])
        self.pending_y: list[np.ndarray] = []
        self.pending_w: list[np.ndarray] = []
        self.n_pending = 0
        self.n_rows = 0
        self.losses: list[float] = []

    def feed(self, y: np.ndarray, words: np.ndarray) -> None:
        """Queue rows (labels, padded word ids ``[n, max_len]``) and train every full batch."""
        self.pending_y.append(y)
        self.pending_w.append(words)
        self.n_pending += len(y)
        self.n_rows += len(y)
        b = self.s.batch_size
        if self.n_pending < b:
            return
        ys = np.concatenate(self.pending_y)
        ws = np.concatenate(self.pending_w)
        full = (len(ys) // b) * b
        for start in range(0, full, b):
            self._step(ys[start:start + b], ws[start:start + b])
        self.pending_y, self.pending_w = [ys[full:]], [ws[full:]]
        self.n_pending = len(ys) - full

    def finish(self) -> pa.Table:
        """Train the partial last batch and return the shard's rows, uses and losses."""
        if self.n_pending:
            self._step(np.concatenate(self.pending_y), np.concatenate(self.pending_w))
        words = self.used[0]
        words.vals[:words.n][words.ids[:words.n] == 0] = 0.0
        return _shard_result([u.ids[:u.n] for u in self.used], [u.vals[:u.n] for u in self.used],
                             [u.uses[:u.n] for u in self.used], self.dense, self.n_rows, self.losses,
                             self.epoch, self.shard)

    def _step(self, yb: np.ndarray, words: np.ndarray) -> None:
        s, spec = self.s, self.spec
        L, D = spec.max_len, spec.embed_dim
        bigram, trigram = numpy_ngram_ids(words, spec.ngram_size)
        b = len(yb)
        dense = self.dense
        sample = np.repeat(np.arange(b), L)
        read = []
        for u, ids in zip(self.used, (words, bigram, trigram)):
            distinct, inv = np.unique(ids.ravel(), return_inverse=True)
            slots = u.local(distinct)
            # counts[k, i]: how many positions of sample i read row k. Sums over positions and the
            # rows' gradients are products with it, so a row is fetched once however often it is read.
            counts = np.bincount(inv * b + sample, minlength=len(slots) * b).reshape(len(slots), b).astype(np.float32)
            read.append((distinct, slots, counts, u.fetch("vals", slots)))
        z = np.concatenate([counts.T @ vals for _, _, counts, vals in read], axis=1) / np.float32(L)
        if s.dropout > 0:
            mask = (self.rng.random(z.shape) >= s.dropout) * np.float32(1.0 / (1.0 - s.dropout))
        else:
            mask = np.ones_like(z)
        zd = z * mask
        a = zd @ dense[3].T + dense[4][0]
        h = np.maximum(a, 0.0)
        logits = (h @ dense[5].T + dense[6][0]).astype(np.float64)
        mx = logits.max(axis=1, keepdims=True)
        ex = np.exp(logits - mx)
        se = ex.sum(axis=1, keepdims=True)
        self.losses.append(float(np.mean(np.log(se[:, 0]) + mx[:, 0] - logits[np.arange(b), yb])))
        g = ex / se
        g[np.arange(b), yb] -= 1.0
        g = (g / b).astype(np.float32)
        grads = {5: g.T @ h, 6: g.sum(axis=0, keepdims=True)}
        ga = (g @ dense[5]) * (a > 0)
        grads[3] = ga.T @ zd
        grads[4] = ga.sum(axis=0, keepdims=True)
        gz = (ga @ dense[3]) * mask / np.float32(L)
        step = len(self.losses)
        for t in DENSE_TENSORS:
            self.dense_adam[t].step(dense[t], grads[t], step)
        for t, (u, (distinct, slots, counts, vals)) in enumerate(zip(self.used, read)):
            gsum = counts @ gz[:, t * D:(t + 1) * D]
            u.uses[slots] += counts.sum(axis=1)
            if t == 0:
                gsum[distinct == 0] = 0.0
            u.adam(slots, vals, gsum, step)


def train_shard(model: dict[int, np.ndarray], table: pa.Table, spec: ModelSpec, s: TrainSettings,
                epoch: int, shard: int) -> pa.Table:
    """Train a copy of ``model`` on one shard's rows (``label_id``, ``word_ids``, in
    training order); return its rows, uses and losses."""
    trainer = ShardTrainer(model, spec, s, epoch, shard)
    if table.num_rows:
        trainer.feed(table.column("label_id").to_numpy().astype(np.int64),
                     _matrix(table.column("word_ids"), spec.max_len))
    return trainer.finish()


def train_stream(model_of, batches, spec: ModelSpec, s: TrainSettings, epoch: int, shard: int):
    """Train one shard on Arrow batches (``label_id``, ``word_ids``) in training order and
    yield its result; ``model_of()`` returns the epoch's starting model."""
    trainer = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if trainer is None:
            trainer = ShardTrainer(model_of(), spec, s, epoch, shard)
        trainer.feed(batch.column("label_id").to_numpy().astype(np.int64),
                     _matrix(batch.column("word_ids"), spec.max_len))
    if trainer is not None:
        yield from trainer.finish().to_batches()


def _by_shard(batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches, cut where the column ``shard`` changes."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        starts = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield int(shards[start]), batch.slice(start, end - start)


def train_shards(model_of, batches, spec: ModelSpec, s: TrainSettings, epoch: int) -> Iterator[pa.RecordBatch]:
    """Train the shards that follow one another in ``batches``, each from the epoch's starting
    model, and yield their losses and the average of their rows."""
    total: dict[int, pa.Table] = {}
    for shard, own in groupby(_by_shard(batches), key=itemgetter(0)):
        # Every batch of a shard's result holds a single tensor.
        for found in train_stream(model_of, (batch for _, batch in own), spec, s, epoch, shard):
            tensor = found.column("tensor")[0].as_py()
            if tensor < 0:
                yield found
            else:
                part = pa.Table.from_batches([found])
                total[tensor] = mean_rows([total[tensor], part] if tensor in total else [part])
    for part in total.values():
        yield from part.to_batches()


def mean_rows(parts: list[pa.Table]) -> pa.Table:
    """The weighted mean of each row of one tensor over the parts that hold it, with its whole weight, by row."""
    ids = [p.column("row").to_numpy() for p in parts]
    rows = np.unique(np.concatenate(ids))
    places = [np.searchsorted(rows, own) for own in ids]
    weights = [p.column("weight").to_numpy() for p in parts]
    total = sum(np.bincount(at, w, len(rows)) for at, w in zip(places, weights))
    mean = None
    for at, w, part in zip(places, weights, parts):
        vecs = part.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1)
        mean = np.zeros((len(rows), vecs.shape[1]), np.float32) if mean is None else mean
        mean[at] += vecs * (w / total[at]).astype(np.float32)[:, None]
    return _block("w", parts[0].column("tensor")[0].as_py(), rows, _list_of_floats(mean), total)


def _list_of_floats(mat: np.ndarray) -> pa.Array:
    mat = np.ascontiguousarray(mat, dtype=np.float32)
    n, k = mat.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), type=pa.float32()))


def _block(kind: str, tensor: int, row, vec: pa.Array, weight, step=None, loss=None) -> pa.Table:
    """Rows of one tensor (kind ``w``), or the losses of one shard (kind ``l``)."""
    k = len(row)
    return pa.table({
        "kind": pa.array([kind] * k, pa.string()),
        "tensor": pa.array(np.full(k, tensor, dtype=np.int32)),
        "row": pa.array(np.asarray(row, dtype=np.int64)),
        "vec": vec,
        "weight": pa.array(np.asarray(weight, dtype=np.float64)),
        "step": pa.array(np.asarray(step, dtype=np.int64)) if step is not None else pa.nulls(k, pa.int64()),
        "loss": pa.array(np.asarray(loss, dtype=np.float64)) if loss is not None else pa.nulls(k, pa.float64()),
    }, schema=pa.schema([("kind", pa.string()), ("tensor", pa.int32()), ("row", pa.int64()), ("vec", pa.list_(pa.float32())),
                         ("weight", pa.float64()), ("step", pa.int64()), ("loss", pa.float64())]))


def _shard_result(rows, tables, uses, dense, n_rows, losses, epoch, shard) -> pa.Table:
    parts = []
    for t in EMBEDDING_TENSORS:
        parts.append(_block("w", t, rows[t], _list_of_floats(tables[t]), uses[t]))
    for t in DENSE_TENSORS:
        k = dense[t].shape[0]
        parts.append(_block("w", t, np.arange(k), _list_of_floats(dense[t]), np.full(k, float(n_rows))))
    if losses:
        k = len(losses)
        parts.append(_block("l", -1, np.full(k, shard), pa.nulls(k, pa.list_(pa.float32())), np.full(k, float(shard)),
                            np.arange(k), losses))
    return pa.concat_tables(parts)


def deal_sizes(n_rows: int, s: TrainSettings) -> tuple[int, int]:
    """``(rounds, shards per round)`` of an epoch over ``n_rows`` rows. Both follow from the rows
    and settings alone, so they are the same on any cluster."""
    shards = max(1, round(n_rows / s.shard_rows))
    rounds = math.ceil(shards / s.round_shards)
    return rounds, math.ceil(shards / rounds)


def store_rows(parts: list[pa.Table], folder: str, name: str) -> None:
    """Write weight rows, one table per tensor, to the file ``name`` in ``folder``.

    The file appears whole. A repeated task writes the same rows again, so the first file may stay.
    """
    from embag.sources.model_store import _fs

    fs, path = _fs(folder)
    fs.create_dir(path, recursive=True)
    # Readers pass over names that start with an underscore.
    unseen, final = f"{path}/_{uuid.uuid4().hex}", f"{path}/{name}.parquet"
    with fs.open_output_stream(unseen) as out, pq.ParquetWriter(out, parts[0].schema, compression="none", use_dictionary=False) as writer:
        for part in parts:
            width = len(part.column("vec")[0])
            writer.write_table(part, row_group_size=max(1, GROUP_BYTES // (4 * width)))
    if fs.get_file_info(final).type == pafs.FileType.NotFound:
        fs.move(unseen, final)


def average_tasks(spark, folder: str, spec: ModelSpec, out: str) -> None:
    """Store in ``out`` the mean ``(tensor, row, vec)`` of each row over the weight tables that the tasks of
    a round stored in ``folder``. Tasks read their own block of rows from each, so nothing is shuffled."""
    from embag.sources.model_store import _fs

    blocks = [(t, low, low + size) for t, (n, width) in spec.shapes().items()
              for size in [max(1, AVERAGED_BYTES // (4 * width))] for low in range(0, n, size)]

    def average(batches):
        fs, path = _fs(folder)
        files = sorted(pads.dataset(path, filesystem=fs, format="parquet").files)
        for at in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            tensor, low, high = blocks[at]
            own = (pads.field("tensor") == tensor) & (pads.field("row") >= low) & (pads.field("row") < high)
            parts = [pads.dataset(f, filesystem=fs, format="parquet").to_table(columns=["tensor", "row", "vec", "weight"], filter=own) for f in files]
            if any(p.num_rows for p in parts):
                store_rows([mean_rows([p for p in parts if p.num_rows]).select(["tensor", "row", "vec"])], out, f"block-{at:06}")
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32())], names=["done"])

    spark.range(0, len(blocks), 1, len(blocks)).mapInArrow(average, "done int").collect()


def merge_rows(model: dict[int, np.ndarray], rows: pa.Table) -> dict[int, np.ndarray]:
    """``model`` with the given ``(tensor, row, vec)`` rows replaced, in place (the
    model is as large as its dimensions make it, so it is not copied)."""
    out = model
    tensors = rows.column("tensor").to_numpy()
    idx = rows.column("row").to_numpy()
    vecs = rows.column("vec").combine_chunks()
    for t, arr in out.items():
        sel = np.nonzero(tensors == t)[0]
        if len(sel):
            flat = vecs.take(pa.array(sel)).flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            arr[idx[sel]] = flat.reshape(len(sel), arr.shape[1])
    return out


def validation_loss(source, features: DataFrame, spec: ModelSpec) -> float | None:
    """Mean cross-entropy of the model at ``source`` on labeled features."""
    from embag.operators.model import score_features

    scored = score_features(features, source, spec, ["label_id"])
    return scored.agg(F.avg(cross_entropy("logits", "label_id"))).first()[0]


def _stream_trainer(source, spec: ModelSpec, s: TrainSettings, epoch: int, folder: str):
    """Train a partition's shards, store the average of their rows in ``folder`` and pass on their losses."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for found in train_shards(source.load, batches, spec, s, epoch):
            if found.column("tensor")[0].as_py() < 0:
                yield found.select(["row", "step", "loss"])
            else:
                rows.append(pa.Table.from_batches([found]).select(["tensor", "row", "vec", "weight"]))
        if rows:
            store_rows(rows, folder, f"part-{TaskContext.get().partitionId():06}")

    return train


def dealt(rows: DataFrame, shards: int, tasks: int, seed: int, epoch: int, key: str = "row_id") -> DataFrame:
    """``(shard, order_key, key, label_id, word_ids)`` in ``tasks`` partitions of whole shards,
    each shard in the epoch's seeded order.

    The shard is a seeded hash of the key, so shards are balanced.
    """
    shard = F.pmod(F.hash(F.xxhash64(F.lit(seed), F.lit(epoch), F.lit(7), F.col(key))), F.lit(shards))
    order = F.xxhash64(F.lit(seed), F.lit(epoch), F.col(key))
    picked = rows.select(shard.alias("shard"), order.alias("order_key"), key, "label_id",
                         F.col("word_ids").cast("array<int>").alias("word_ids"))
    return picked.repartitionById(tasks, F.col("shard") % tasks).sortWithinPartitions("shard", "order_key", key)


def epoch_rounds(train: DataFrame, rounds: int, seed: int, epoch: int, folder: str, key: str = "row_id") -> Iterator[DataFrame]:
    """The rows of each round. Several rounds are written apart once, so that a round reads its own rows alone."""
    if rounds == 1:
        yield train
        return
    turn = F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), F.lit(11), F.col(key)), F.lit(rounds)).alias("round")
    train.select(key, "label_id", "word_ids", turn).repartition("round").write.partitionBy("round").parquet(folder)
    for i in range(rounds):
        yield train.sparkSession.read.parquet(folder).where(F.col("round") == i).drop("round")


@dataclass
class TrainResult:
    best_dir: str
    best_epoch: int
    history: list[dict]
    # The loss of every step: ``epoch, round, shard, step, loss``.
    step_losses: DataFrame | None


def _in_task(spark, work) -> None:
    """Run ``work()`` in one task on an executor."""

    def run(batches):
        for _ in batches:
            pass
        work()
        yield pa.RecordBatch.from_arrays([pa.array([1], pa.int32())], names=["done"])

    spark.range(1, numPartitions=1).mapInArrow(run, "done int").collect()


def _write_first_model(spark, spec: ModelSpec, seed: int, folder: str) -> str:
    from embag.sources.model_store import save_arrays

    _in_task(spark, lambda: save_arrays(init_weights(spec, seed), folder))
    return folder


def _write_next_model(spark, current: str, rows: str, folder: str) -> str:
    """The model at ``current`` with the weight rows stored at ``rows``, written to ``folder``."""
    from embag.sources.model_store import load_arrays, save_arrays

    def update() -> None:
        model = {t: np.array(a) for t, a in load_arrays(current).items()}
        save_arrays(merge_rows(model, _read_rows(rows)), folder)

    _in_task(spark, update)
    return folder


def fit(train: DataFrame, validation: DataFrame | None, spec: ModelSpec, s: TrainSettings, work_dir: str,
        key: str = "row_id") -> TrainResult:
    """Train on ``train`` features (``key, label_id, word_ids, bigram_ids, trigram_ids``)
    and keep the epoch with the lowest validation loss (the last epoch without
    validation rows). Models are written under ``work_dir`` (shared storage), from where
    workers read them; ``best_dir`` of the result names the kept one."""
    from embag.sources.model_store import ModelSource, remove_folder

    spark = train.sparkSession
    n_rows = train.count()
    rounds, shards = deal_sizes(n_rows, s)
    tasks = min(shards, s.round_tasks)
    seed = int(s.seed)
    current = _write_first_model(spark, spec, seed, f"{work_dir}/init")
    if not n_rows:
        return TrainResult(current, -1, [], None)
    best_dir, best_loss, best_epoch = current, None, -1
    history, loss_folders = [], []
    n_validation = validation.count() if validation is not None else 0
    has_validation = n_validation > 0
    if has_validation:
        # Every scoring task loads the model once; small validation sets are not spread
        # over more tasks than their size warrants.
        parts = max(1, math.ceil(n_validation / s.validation_rows_per_task))
        if parts < validation.rdd.getNumPartitions():
            validation = validation.coalesce(parts)
    for epoch in range(s.epochs):
        for i, rows in enumerate(epoch_rounds(train, rounds, seed, epoch, f"{work_dir}/dealt-{epoch}", key)):
            folder = f"{work_dir}/round-{epoch}-{i}"
            weights = f"{folder}-weights"
            trainer = _stream_trainer(ModelSource(array_folder=current), spec, s, epoch * rounds + i, weights)
            dealt(rows, shards, tasks, seed, epoch, key).mapInArrow(trainer, LOSS_SCHEMA).write.parquet(folder)
            if tasks > 1:
                average_tasks(spark, weights, spec, f"{folder}-averaged")
                remove_folder(weights)
                weights = f"{folder}-averaged"
            previous, current = current, _write_next_model(spark, current, weights, f"{work_dir}/model-{epoch}-{i}")
            loss_folders.append((epoch, i, folder))
            remove_folder(weights)
            if previous != best_dir:
                remove_folder(previous)
        remove_folder(f"{work_dir}/dealt-{epoch}")
        val_loss = validation_loss(ModelSource(array_folder=current), validation, spec) if has_validation else None
        history.append({"epoch": epoch, "validation_loss": val_loss})
        # Only the current and the best epoch's arrays are kept; older ones go.
        if not has_validation or best_loss is None or val_loss < best_loss:
            remove_folder(best_dir)
            best_dir, best_epoch = current, epoch
            if has_validation:
                best_loss = val_loss
            continue
        if epoch - best_epoch >= s.patience:
            break
    return TrainResult(best_dir, best_epoch, history, _step_losses(spark, loss_folders))


def _step_losses(spark, folders: list[tuple[int, int, str]]) -> DataFrame | None:
    """The losses of all rounds; none if no row was trained on."""
    frames = [spark.read.schema(LOSS_SCHEMA).parquet(folder).select(
        F.lit(epoch).alias("epoch"), F.lit(i).alias("round"), F.col("row").alias("shard"), "step", "loss") for epoch, i, folder in folders]
    return reduce(DataFrame.unionByName, frames) if frames else None


def _read_rows(folder: str) -> pa.Table:
    """A ``(tensor, row, vec)`` Parquet table read in Python; empty if no row was trained."""
    from embag.sources.model_store import _fs

    fs, path = _fs(folder)
    return pq.read_table(path, filesystem=fs, columns=["tensor", "row", "vec"])


def weights_frame(spark, array_folder: str, spec: ModelSpec, rows_per_task: int = 25_000) -> DataFrame:
    """The model stored at ``array_folder`` as ``(tensor, row, vec)`` rows, emitted by
    executors that read the arrays themselves."""
    from embag.sources.model_store import load_arrays

    shapes = spec.shapes()
    tensors = sorted(shapes)
    starts = np.cumsum([0] + [shapes[t][0] for t in tensors])
    total = int(starts[-1])

    def emit(batches):
        m = load_arrays(array_folder)
        for batch in batches:
            gid = batch.column(0).to_numpy()
            if len(gid) == 0:
                continue
            which = np.searchsorted(starts, gid, side="right") - 1
            for k in np.unique(which):
                sel = gid[which == k]
                t = tensors[k]
                local = sel - starts[k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sel), t, dtype=np.int32)), pa.array(local.astype(np.int64)),
                     _list_of_floats(m[t][local])],
                    names=["tensor", "row", "vec"],
                )

    n_parts = max(1, math.ceil(total / rows_per_task))
    return spark.range(0, total, 1, n_parts).mapInArrow(emit, WEIGHTS_SCHEMA)


def save_weights(spark, array_folder: str, spec: ModelSpec, folder: str) -> None:
    """Write the rows of :func:`weights_frame` to the Parquet table ``folder``, in place of what it held.

    Tasks store the rows they read themselves: passed on as table rows, a model's millions of
    numbers would keep the JVM busy for longer than a small corpus takes to train.
    """
    from embag.sources.model_store import load_arrays

    blocks = [(t, low, min(low + size, n)) for t, (n, width) in spec.shapes().items()
              for size in [max(1, SAVED_BYTES // (4 * width))] for low in range(0, n, size)]

    def save(batches):
        for at in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            t, low, high = blocks[at]
            rows = pa.table([pa.array(np.full(high - low, t, np.int32)), pa.array(np.arange(low, high)),
                             _list_of_floats(load_arrays(array_folder)[t][low:high])], names=["tensor", "row", "vec"])
            store_rows([rows], folder, f"block-{at:06}")
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32())], names=["done"])

    spark.createDataFrame([], WEIGHTS_SCHEMA).write.mode("overwrite").parquet(folder)
    spark.range(0, len(blocks), 1, len(blocks)).mapInArrow(save, "done int").collect()


def with_settings(s: TrainSettings, **changes) -> TrainSettings:
    return replace(s, **{k: v for k, v in changes.items() if v is not None})

