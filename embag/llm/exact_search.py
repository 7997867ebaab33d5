"""The nearest vectors by inner product, exactly, with a three-phase uniform threshold.

A score is a sum over groups of dimensions, and each group ranks the vectors in a list of
its own. First, every task gathers the best of each list and adds up their whole scores;
the k-th best score known then is a safe cutoff, as the true one can't be lower. Second, a
vector that reaches the cutoff must have at least an equal share of it in one of the lists,
so every task collects the entries that reach this uniform threshold. Third, the scores of
these few are resolved exactly and ranked.

The vectors stay where they are: only the queries, a bounded number at a time, and their
cutoffs are sent to the tasks, and only lists and results of length k move between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embag.llm.inputs import input_table
from embag.session import cut_lineage

# Components are scaled by this and rounded down to integers.
SCALE = 1024
LISTS = 4
# Queries sent to the tasks at a time, about 32 MB for 64 dimensions.
QUERIES = 65_536
# Vectors and queries multiplied at once, which bounds memory.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 256
# Tasks whose lists are merged before all are.
MERGED = 64
# Below every score, and with a negative of its own.
NONE = np.iinfo(np.int64).min + 1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector array<double>)`` of the rows with an id and a vector of finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))


def integers(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The scaled components, one row per vector; vectors are cut or filled with zeros to ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = max(sizes, default=0) if width is None else width
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
    if (sizes == width).all():
        return flat.reshape(-1, width)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out, kept = np.zeros((len(sizes), width)), place < width
    out[np.repeat(np.arange(len(sizes)), sizes)[kept], place[kept]] = flat[kept]
    return out


def score_lists(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """``[query, vector]`` integers per group of dimensions; their sum is the score.

    Floating-point products are exact below 2^53. Larger ones are computed as whole numbers
    in a single list and held within the range of long.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        groups = zip(*(np.array_split(x, LISTS, axis=1) for x in (queries, vectors)), strict=True)
        return [(q @ v.T).astype(np.int64) for q, v in groups]
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, vectors)]
    return [np.clip(whole[0] @ whole[1].T, NONE + 1, -NONE).astype(np.int64)]


class Queries:
    """A bounded set of queries, and the blocks of their scores with a task's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray], np.ndarray]]:
        """``(queries, vector ids, score lists, own)``; ``own`` marks a query's own row."""
        for batch in batches:
            for start in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(start, VECTOR_BLOCK)
                ids, vectors = part.column(0).to_numpy(), integers(part.column(1), self.vectors.shape[1])
                for first in range(0, len(self.ids), QUERY_BLOCK):
                    some = slice(first, first + QUERY_BLOCK)
                    yield some, ids, score_lists(self.vectors[some], vectors), self.ids[some, None] == ids


def best_known(queries: Queries, batches: Iterator[pa.RecordBatch], k: int) -> np.ndarray:
    """``[query, k]``: a task's best whole scores among the ``k`` first entries of each list."""
    best = np.full((len(queries.ids), k), NONE)
    for some, ids, lists, own in queries.blocks(batches):
        met = np.zeros(own.shape, bool)
        for scores in lists:
            # One more than k, as the query's own row may be among them.
            first = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[:, :k + 1]
            np.put_along_axis(met, first, True, axis=1)
        found = np.where(met & ~own, sum(lists), NONE)
        best[some] = -np.partition(-np.concatenate([best[some], found], axis=1), k - 1, axis=1)[:, :k]
    return best


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank int, vector_id, score long)``: each query's ``k`` highest scores, all if fewer.

    Ties go to the smaller id. Rows of ``vectors`` with the query's id are taken for its own
    and left out. Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part; a shorter vector counts as if it ended in zeros. Repeated rows
    are found each.
    """
    rows, asked = usable(vectors, id_col, vector_col), cut_lineage(usable(queries, id_col, vector_col))
    # Half full on average, so that no round exceeds the bound by chance.
    rounds = -(-asked.count() // (QUERIES // 2)) or 1
    found = [_one_round(rows, asked.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == i), k) for i in range(rounds)]
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    return results


def _one_round(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    table = asked.toArrow().sort_by("id").combine_chunks()
    vectors = integers(table["vector"].combine_chunks()) if table.num_rows else np.zeros((0, 0))
    known = spark.sparkContext.broadcast(Queries(table["id"].to_numpy(), vectors))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = best_known(known.value, batches, k)
        ends = pa.array(np.arange(0, best.size + 1, k), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(best)), pa.int32()), pa.ListArray.from_arrays(ends, pa.array(best.ravel()))],
                                         names=["query", "scores"])

    merged = F.slice(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), 1, k).alias("scores")
    lists = rows.mapInArrow(gather, "query int, scores array<long>").withColumn("part", F.spark_partition_id() / F.lit(MERGED))
    cutoffs = lists.groupBy("query", F.floor("part").alias("part")).agg(merged).groupBy("query").agg(merged).select(
        "query", F.get("scores", F.lit(k - 1)).alias("cutoff")).toArrow()
    cutoff = np.full(table.num_rows, NONE)
    cutoff[cutoffs["query"].to_numpy()] = cutoffs["cutoff"].to_numpy()
    safe = spark.sparkContext.broadcast(cutoff)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, ids, lists, own in known.value.blocks(batches):
            least = safe.value[some, None]
            enough = np.logical_or.reduce([scores >= least // len(lists) for scores in lists]) & ~own
            query, vector = np.nonzero(enough)
            scores = sum(x[query, vector] for x in lists)
            kept = scores >= least[query, 0]
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (known.value.ids[some][query], ids[vector], scores)],
                                             names=["query_id", "vector_id", "score"])

    entries = rows.mapInArrow(collect, f"query_id {rows.schema['id'].dataType.simpleString()}, "
                                       f"vector_id {rows.schema['id'].dataType.simpleString()}, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vector_id"))
    return entries.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vector_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = input_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return search(vectors, vectors.where(F.col("vec_id") % 100 == 0)).withColumnRenamed("vector_id", "vec_id")
