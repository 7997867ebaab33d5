"""Exact 0-based ranks over a whole table without moving it into one partition.

A global ``row_number()`` would sort every row in a single task. Instead rows are cut
into buckets whose order agrees with the wanted order and whose size is bounded by
construction, each bucket is counted (a small table), a running sum over that small
table gives each bucket's first rank, and a ``row_number()`` inside each bucket adds
the rest. The only shuffle of the big side is the one the bucket window needs; the
offset join reuses its partitioning (or becomes a broadcast when AQE measures the
bucket table as small).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embag.session import cut_lineage

# Rows in one file block of the file-order rank: line_no >> FILE_BLOCK_BITS.
FILE_BLOCK_BITS = 16
# Buckets of the hash-order rank: the top HASH_BUCKET_BITS bits of a 64-bit hash.
HASH_BUCKET_BITS = 18


def exact_rank(df: DataFrame, bucket: Sequence[Column | str], order: Sequence[Column | str],
               rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in the order ``bucket + order``.

    ``bucket`` columns must be a prefix-compatible coarsening of the order: every row of
    an earlier bucket sorts before every row of a later one. ``order`` must break all
    ties inside a bucket for the rank to be deterministic.
    """
    bucket_names = []
    tmp = df
    for i, b in enumerate(bucket):
        name = b if isinstance(b, str) else f"__bucket{i}"
        if not isinstance(b, str):
            tmp = tmp.withColumn(name, b)
        bucket_names.append(name)
    counts = tmp.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("__n"))
    # The bucket table is small (its size is bounded by the bucket design), so one
    # ordered pass over it is cheap even though the window has no partition key.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ),
    ).drop("__n")
    within = Window.partitionBy(*bucket_names).orderBy(*order)
    ranked = tmp.withColumn("__rn", F.row_number().over(within))
    out = ranked.join(offsets, bucket_names, "inner")
    out = out.withColumn(rank_col, (F.col("__offset") + F.col("__rn") - 1).cast("bigint"))
    drop = ["__rn", "__offset"] + [n for n in bucket_names if n.startswith("__bucket")]
    return out.drop(*drop)


def range_order_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col``, the 0-based place of each row in ``order``, for any sort key.

    Rows are cut into ranges of about equal size at quantiles that Spark samples, so a key
    with few distinct values or long gaps is no trouble as long as ``order`` breaks ties. The
    rows are stored once in that order; pass keys rather than whole rows. Only one number
    per range is summed in order.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # A row's number holds its range above 33 bits and its place in the range below.
    placed = cut_lineage(sorted_rows.withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = dict(zip([r[0] for r in sizes], accumulate([0, *(r[1] for r in sizes)]), strict=False))
    start = F.get(F.lit([before.get(i, 0) for i in range(max(before, default=0) + 1)]), part.cast("int"))
    return placed.withColumn(rank_col, start.cast("bigint") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))).drop("__at")


def file_order_rank(df: DataFrame, file_col: str = "file_name", line_col: str = "line_no",
                    rank_col: str = "pos") -> DataFrame:
    """Position of each row in file order (file name, then line number).

    Buckets are blocks of 2^16 line numbers of one file, so even a file holding a large
    share of all rows is ranked by many tasks.
    """
    return exact_rank(
        df,
        bucket=[file_col, F.shiftright(F.col(line_col), FILE_BLOCK_BITS).alias("blk")],
        order=[line_col],
        rank_col=rank_col,
    )


def seeded_hash(seed: int, key: str) -> Column:
    """A 64-bit hash of (seed, key); the order it induces is a seeded permutation."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))


def hash_order_rank(df: DataFrame, key: str, seed: int, rank_col: str = "rank") -> DataFrame:
    """Rank rows by a seeded hash of a unique key (ties, which are rare, by the key).

    The bucket is the top bits of the hash, so buckets are equally sized for any data
    and independent of how the input is partitioned.
    """
    h = seeded_hash(seed, key)
    with_h = df.withColumn("__h", h)
    out = exact_rank(
        with_h,
        bucket=[F.shiftright(F.col("__h"), 64 - HASH_BUCKET_BITS).alias("hb")],
        order=["__h", key],
        rank_col=rank_col,
    )
    return out.drop("__h")


def running_totals(df: DataFrame, partition: Sequence[str], bucket: Column, order: Sequence[Column | str],
                   values: Sequence[str], suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``values`` (and ``__cnt`` + suffix, a running count)
    within each ``partition`` group in the order ``bucket, order``.

    ``bucket`` must coarsen the order inside a group (every row of a lower bucket sorts
    first). Totals per (group, bucket) form a small table whose prefix sums give each
    bucket its starting totals; a window inside each bucket adds the rest. A group that
    holds a large share of all rows is spread over its buckets instead of one task.
    """
    part = list(partition)
    tmp = df.withColumn("__blk", bucket).withColumn("__one", F.lit(1).cast("bigint"))
    cols = list(values) + ["__one"]
    per_bucket = tmp.groupBy(*part, "__blk").agg(*(F.sum(c).alias(f"__b_{c}") for c in cols))
    before = Window.partitionBy(*part).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *part, "__blk",
        *(F.coalesce(F.sum(f"__b_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in cols),
    )
    within = Window.partitionBy(*part, "__blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ran = tmp.select("*", *(F.sum(c).over(within).alias(f"__w_{c}") for c in cols))
    out = ran.join(offsets, part + ["__blk"], "inner")
    named = {c: c + suffix for c in values}
    named["__one"] = "__cnt" + suffix
    out = out.select("*", *((F.col(f"__o_{c}") + F.col(f"__w_{c}")).alias(named[c]) for c in cols))
    drop = ["__blk", "__one"] + [f"__{k}_{c}" for k in ("o", "w") for c in cols]
    return out.drop(*drop)
