"""The embedding-bag classifier: weights as a table, forward pass in Arrow batches.

Model (after Joulin et al. 2016, "Bag of Tricks for Efficient Text Classification"):
three embedding tables (words, hashed previous-word ids, hashed previous-two-word ids)
are looked up at every padded position and averaged over all ``max_len`` positions
(padding included), the three averages are concatenated into ``z``, then
``logits = W2 · relu(W1 · z + b1) + b2`` (no softmax).

Weights are stored as rows ``(tensor, row, vec)``: tensor 0 word table ``[V, D]``,
1 and 2 the n-gram tables ``[N, D]``, 3 ``W1 [H, 3D]``, 4 ``b1`` (one row), 5
``W2 [C, H]`` and 6 ``b2`` (one row). The size of a model is fixed by its parameters
(vocabulary cap, bucket count, dimensions), never by the data it scores; small models
are broadcast, larger ones are read by each Python worker from shared storage, and ones
larger than a worker are scored slice by slice (``sliced_model``).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest model (bytes of float32 weights) scored through a broadcast.
MODEL_BROADCAST_LIMIT = 2 * 1024**3
# Rows per NumPy chunk inside an Arrow batch, to bound gather memory.
_CHUNK = 512

WEIGHTS_SCHEMA = "tensor int, row bigint, vec array<float>"


@dataclass(frozen=True)
class ModelSpec:
    n_words: int
    n_classes: int
    embed_dim: int = 300
    hidden_size: int = 256
    ngram_size: int = 200000
    max_len: int = 32

    def shapes(self) -> dict[int, tuple[int, int]]:
        d, h = self.embed_dim, self.hidden_size
        return {
            0: (self.n_words, d),
            1: (self.ngram_size, d),
            2: (self.ngram_size, d),
            3: (h, 3 * d),
            4: (1, h),
            5: (self.n_classes, h),
            6: (1, self.n_classes),
        }

    def n_params(self) -> int:
        return sum(r * c for r, c in self.shapes().values())

    def nbytes(self) -> int:
        return 4 * self.n_params()

    def to_dict(self) -> dict:
        return asdict(self)


def _fixture_element(t: int, r):
    """The element function of tensor ``t`` at row column ``r``, as a one-argument lambda."""

    def element(c):
        v = ((r + 1) * (c + 3) * 7919 + r * r * 31 + t * 101) % 1009 % 23 - 11
        zero = F.lit(t == 0) & (r == 0)
        return F.when(zero, F.lit(0.0)).otherwise(v / 16.0).cast("float")

    return element


def fixture_weights(spark: SparkSession, spec: ModelSpec) -> DataFrame:
    """A closed-form model whose logits are exact in float64.

    Element (t, r, c) is 0 for the biases (t = 4, 6) and for word row 0, else
    ``((((r+1)(c+3)·7919 + 31r² + 101t) mod 1009) mod 23 - 11) / 16``. Every value is
    a multiple of 1/16, so sums and products are exact for power-of-two ``max_len``.
    The table is generated by executors from ``spark.range``.
    """
    parts = []
    for t, (rows, cols) in spec.shapes().items():
        r = F.col("id")
        if t in (4, 6):
            vec = F.array_repeat(F.lit(0.0).cast("float"), cols)
        else:
            vec = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(cols - 1).cast("bigint")), _fixture_element(t, r))
        parts.append(spark.range(rows).select(F.lit(t).alias("tensor"), F.col("id").alias("row"), vec.alias("vec")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fixture_arrays(spec: ModelSpec) -> dict[int, np.ndarray]:
    """The arrays of :func:`fixture_weights`, computed directly from the same closed form
    (exact int64 arithmetic, then sixteenths), for scoring without gathering a table."""
    out = {}
    for t, (rows, cols) in spec.shapes().items():
        if t in (4, 6):
            out[t] = np.zeros((rows, cols), dtype=np.float32)
            continue
        r = np.arange(rows, dtype=np.int64)[:, None]
        c = np.arange(cols, dtype=np.int64)[None, :]
        v = ((r + 1) * (c + 3) * 7919 + r * r * 31 + t * 101) % 1009 % 23 - 11
        arr = (v / 16.0).astype(np.float32)
        if t == 0:
            arr[0] = 0.0
        out[t] = arr
    return out


def weights_to_numpy(weights: DataFrame, spec: ModelSpec, limit: int = MODEL_BROADCAST_LIMIT) -> dict[int, np.ndarray]:
    """Gather the weight table into float32 arrays of the spec's shapes.

    Only model-sized data reaches the driver; the size is checked first.
    """
    if spec.nbytes() > limit:
        raise ValueError(
            f"model of {spec.nbytes()} bytes exceeds the broadcast limit of {limit} bytes; "
            "score it with smaller dimensions or raise the limit"
        )
    table = weights.select("tensor", "row", "vec").toArrow()
    tensors = table.column("tensor").to_numpy()
    rows = table.column("row").to_numpy()
    vecs = table.column("vec")
    out = {}
    for t, (nr, nc) in spec.shapes().items():
        arr = np.zeros((nr, nc), dtype=np.float32)
        sel = np.nonzero(tensors == t)[0]
        if len(sel):
            vals = vecs.take(sel).combine_chunks()
            flat = vals.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            arr[rows[sel]] = flat.reshape(len(sel), nc)
        out[t] = arr
    return out


def numpy_to_weight_rows(arrays: dict[int, np.ndarray]):
    """Yield ``(tensor, row, vec)`` tuples; used by writers that run on executors."""
    for t in sorted(arrays):
        for r, vec in enumerate(arrays[t]):
            yield t, r, vec


def pool(arrays: dict[int, np.ndarray], word_ids: np.ndarray, bigram_ids: np.ndarray, trigram_ids: np.ndarray) -> np.ndarray:
    """Mean embeddings ``[B, 3D]`` in float64."""
    sums = [arrays[t][ids].astype(np.float64).sum(axis=1) for t, ids in enumerate((word_ids, bigram_ids, trigram_ids))]
    return np.concatenate(sums, axis=1) / float(word_ids.shape[1])


def classify(arrays: dict[int, np.ndarray], pooled: np.ndarray) -> np.ndarray:
    """Logits ``[B, C]`` of pooled vectors in float64."""
    hidden = np.maximum(pooled @ arrays[3].astype(np.float64).T + arrays[4][0].astype(np.float64), 0.0)
    return hidden @ arrays[5].astype(np.float64).T + arrays[6][0].astype(np.float64)


def forward(arrays: dict[int, np.ndarray], word_ids: np.ndarray, bigram_ids: np.ndarray,
            trigram_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled vectors ``[B, 3D]`` and logits ``[B, C]`` in float64."""
    pooled = pool(arrays, word_ids, bigram_ids, trigram_ids)
    return pooled, classify(arrays, pooled)


def _list_column(values: np.ndarray):
    import pyarrow as pa

    n, k = values.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), type=pa.float64()))


def _matrix(col, length: int) -> np.ndarray:
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.int64).reshape(-1, length)


def score_features(features: DataFrame, model, spec: ModelSpec,
                   keys: list[str], outputs: tuple[str, ...] = ("logits",)) -> DataFrame:
    """Add ``pooled`` and/or ``logits`` to padded features in one Arrow stage.

    ``model`` is a dict of arrays (small models, broadcast) or a
    :class:`~embag.sources.model_store.ModelSource`; each Python worker loads the model
    once. Rows are processed in bounded chunks so memory does not grow with the batch
    size.
    """
    from embag.sources.model_store import ModelSource

    spark = features.sparkSession
    source = model if isinstance(model, ModelSource) else ModelSource(arrays=model)
    source.prepare(spark)
    length = spec.max_len
    key_fields = [features.schema[k] for k in keys]
    out_fields = list(key_fields)
    for name in outputs:
        out_fields.append(T.StructField(name, T.ArrayType(T.DoubleType())))
    schema = T.StructType(out_fields)

    def run(batches):
        import pyarrow as pa

        w = source.load()
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            wid = _matrix(batch.column("word_ids"), length)
            bid = _matrix(batch.column("bigram_ids"), length)
            tid = _matrix(batch.column("trigram_ids"), length)
            pooled_parts, logit_parts = [], []
            for s in range(0, n, _CHUNK):
                p, lg = forward(w, wid[s:s + _CHUNK], bid[s:s + _CHUNK], tid[s:s + _CHUNK])
                pooled_parts.append(p)
                logit_parts.append(lg)
            cols = [batch.column(k) for k in keys]
            res = {"pooled": np.concatenate(pooled_parts), "logits": np.concatenate(logit_parts)}
            for name in outputs:
                cols.append(_list_column(res[name]))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                [pa.field(f.name, pa.list_(pa.float64()) if f.name in outputs else batch.schema.field(f.name).type)
                 for f in schema.fields]))

    return features.select(*keys, "word_ids", "bigram_ids", "trigram_ids").mapInArrow(run, schema)
