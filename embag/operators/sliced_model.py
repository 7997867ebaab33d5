"""Scoring with embedding tables that are larger than a worker's memory.

The tables are cut by dimension, not by row: one slice holds a few dimensions of every
embedding. A pass over the features adds one slice's part of the mean vectors, so a worker
holds a single slice, frequent ids are no burden to any task, and no embedding is shuffled.
Each pass is stored before the next begins, as chained passes would hold all slices at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embag.operators.model import ModelSpec, _list_column, _matrix, classify, pool
from embag.session import cut_lineage, job_dir
from embag.sources.model_store import ModelSource

FEATURES = ["word_ids", "bigram_ids", "trigram_ids"]
ROWS_AT_ONCE = 512


def _with_lists(df: DataFrame, source: ModelSource, inputs: list[str], lengths: list[int], name: str, use) -> DataFrame:
    """``df`` plus ``name array<double>``: ``use(arrays, *matrices)`` of the fixed-length arrays ``inputs``."""
    source.prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = source.load()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                found = use(arrays, *(_numbers(batch.column(c), n) for c, n in zip(inputs, lengths, strict=True)))
                yield pa.RecordBatch.from_arrays([*batch.columns, _list_column(found)], names=[*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def _numbers(column: pa.Array, length: int) -> np.ndarray:
    if pa.types.is_integer(column.type.value_type):
        return _matrix(column, length)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def score_in_slices(features: DataFrame, weights: DataFrame, spec: ModelSpec, keys: list[str],
                    outputs: tuple[str, ...], limit: int) -> DataFrame:
    """``keys`` and ``outputs`` (``pooled``, ``logits``), with at most ``limit`` bytes of embeddings in a worker.

    Even one dimension of all rows must fit. The dense layers are gathered, as their size
    doesn't depend on the number of embeddings.
    """
    shapes = spec.shapes()
    rows = sum(shapes[t][0] for t in range(3))
    width = min(spec.embed_dim, limit // (4 * rows))
    if width < 1:
        raise ValueError(f"one dimension of {rows} embeddings takes more than {limit} bytes")
    folder = job_dir(features.sparkSession, "embedding_slices")
    scored, parts = features.select(*keys, *FEATURES), []
    for start in range(0, spec.embed_dim, width):
        size, part = min(width, spec.embed_dim - start), f"pooled from {start}"
        weights.where("tensor < 3").select("tensor", "row", F.slice("vec", start + 1, size).alias("vec")).write.parquet(f"{folder}/{start}")
        source = ModelSource(weight_folder=f"{folder}/{start}", shapes={t: (shapes[t][0], size) for t in range(3)})
        scored = cut_lineage(_with_lists(scored, source, FEATURES, [spec.max_len] * 3, part, pool))
        parts.append((part, size))
    # Each part holds its dimensions of the three tables one after the other.
    whole = F.concat(*(F.slice(p, t * size + 1, size) for t in range(3) for p, size in parts))
    scored = scored.select(*keys, whole.alias("pooled"))
    if "logits" in outputs:
        dense = {t: np.zeros(shapes[t], np.float32) for t in range(3, 7)}
        for tensor, row, vec in weights.where("tensor >= 3").select("tensor", "row", "vec").collect():
            dense[tensor][row] = vec
        scored = _with_lists(scored, ModelSource(arrays=dense), ["pooled"], [3 * spec.embed_dim], "logits", classify)
    return scored.select(*keys, *outputs)
