"""Corpus profiles used to choose the padded length, the vocabulary size and to
check label files: lengths, label balance, out-of-vocabulary rates and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embag.functions.text import tokenize
from embag.operators.vocab import UNK_ID, build_vocab


def text_length_stats(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``n_rows``, ``n_tokens``, ``avg_len`` (integer mean, rounded down) and the
    exact ``median_len`` (mean of the two middle values for an even count).

    The median comes from the count of rows per length, a table as small as the number
    of distinct lengths, so no task ever holds all lengths.
    """
    lens = corpus.select(F.size(tokenize(text_col)).cast("bigint").alias("len"))
    per_len = lens.groupBy("len").agg(F.count(F.lit(1)).alias("c"))
    cum = per_len.select(
        "len", "c", F.sum("c").over(Window.orderBy("len").rowsBetween(Window.unboundedPreceding, 0)).alias("cum")
    )
    n = F.sum("c").over(Window.partitionBy())
    ranked = cum.select("len", "c", "cum", n.alias("n"))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def at(r):
        return F.min(F.when(F.col("cum") >= r, F.col("len")))

    return ranked.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("len") * F.col("c")), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.floor(F.sum(F.col("len") * F.col("c")) / F.sum("c")).cast("bigint").alias("avg_len"),
        ((at(lo) + at(hi)) / 2.0).cast("double").alias("median_len"),
    )


def label_distribution(corpus: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows and share of all rows per label."""
    counts = corpus.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = corpus.agg(F.count(F.lit(1))).scalar()
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def length_percentiles(corpus: DataFrame, label_col: str = "label", text_col: str = "text",
                       accuracy: int = 10000) -> DataFrame:
    """Per label: exact row count and approximate p50/p90/p99 of the token count.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative rank
    error about ``1/accuracy``) and merges summaries map-side, so a label holding most
    rows costs no more memory than a small one.
    """
    lens = corpus.select(F.col(label_col).alias("label"), F.size(tokenize(text_col)).cast("bigint").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = lens.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
    return agg.select(
        "label",
        "n_rows",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_tokens(corpus: DataFrame, label_col: str = "label", text_col: str = "text",
                           rsd: float = 0.01) -> DataFrame:
    """Per label: exact row count and a HyperLogLog++ estimate of its distinct tokens.

    The distinct count is estimated from a fixed-size sketch per label, merged across
    partitions, instead of shuffling every (label, token) pair.
    """
    per_row = corpus.select(F.col(label_col).alias("label"), tokenize(text_col).alias("tokens"))
    rows = per_row.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    toks = per_row.select("label", F.explode("tokens").alias("tok"))
    est = toks.groupBy("label").agg(F.approx_count_distinct("tok", rsd).cast("bigint").alias("n_distinct"))
    return rows.join(est, "label", "left").select(
        "label", "n_rows", F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct")
    )


def oov_rate_by_label(encoded: DataFrame, label_col: str = "label", ids_col: str = "word_ids") -> DataFrame:
    """Per label: tokens, tokens mapped to the unknown id, and their share."""
    per_row = encoded.select(
        F.col(label_col).alias("label"),
        F.size(ids_col).cast("bigint").alias("nt"),
        F.size(F.filter(ids_col, lambda x: x == UNK_ID)).cast("bigint").alias("nu"),
    )
    agg = per_row.groupBy("label").agg(F.sum("nt").alias("n_tokens"), F.sum("nu").alias("n_unknown"))
    return agg.select(
        "label", "n_tokens", "n_unknown",
        F.when(F.col("n_tokens") > 0, F.col("n_unknown") / F.col("n_tokens")).alias("oov_rate"),
    )


def vocab_coverage_curve(counts: DataFrame, sizes=(1000, 5000, 10000, 20000, 50000)) -> DataFrame:
    """Per vocabulary size: entries (reserved included) and the share of all token
    occurrences whose token receives an id of 2 or more.

    One ranking of the word counts serves every size: a word with rank r (1-based among
    non-reserved words) is in the vocabulary of size s when r <= s - 2.
    """
    spark = counts.sparkSession
    sizes = sorted({int(s) for s in sizes})
    if sizes[0] < 2:
        raise ValueError("vocabulary sizes must be at least 2")
    top = build_vocab(counts, sizes[-1]).where(F.col("word_id") >= 2)
    ranked = top.join(counts.select("word", "n"), "word").select((F.col("word_id") - 1).alias("r"), "n")
    # Each word falls into the smallest size whose vocabulary holds it.
    smallest = None
    for s in reversed(sizes):
        smallest = F.when(F.col("r") <= s - 2, F.lit(s)) if smallest is None else F.when(F.col("r") <= s - 2, F.lit(s)).otherwise(smallest)
    per_bucket = ranked.groupBy(smallest.alias("vocab_size")).agg(
        F.count(F.lit(1)).alias("n_in"), F.sum("n").alias("n_covered")
    )
    size_df = spark.createDataFrame([(s,) for s in sizes], "vocab_size int")
    filled = size_df.join(per_bucket, "vocab_size", "left").na.fill(0, ["n_in", "n_covered"])
    # Cumulative over the handful of sizes: a size covers every smaller size's words.
    upto = Window.orderBy("vocab_size").rowsBetween(Window.unboundedPreceding, 0)
    total = counts.agg(F.sum("n").cast("double")).scalar()
    return filled.select(
        F.col("vocab_size").cast("int"),
        (F.sum("n_in").over(upto) + 2).cast("bigint").alias("n_words"),
        F.when(total > 0, F.sum("n_covered").over(upto) / total).otherwise(F.lit(0.0)).alias("covered"),
    )


def label_list_check(corpus: DataFrame, label_index: DataFrame, label_col: str = "label") -> DataFrame:
    """Every label of the corpus or of a label file: its id in the file, its corpus row
    count and status 'ok', 'missing_from_list' (would fall to class 0) or 'unused'."""
    counts = corpus.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    both = counts.join(label_index.select("label", "label_id"), "label", "full_outer")
    status = (
        F.when(F.col("label_id").isNotNull() & F.col("n_rows").isNotNull(), F.lit("ok"))
        .when(F.col("label_id").isNull(), F.lit("missing_from_list"))
        .otherwise(F.lit("unused"))
    )
    return both.select(
        "label", F.col("label_id").cast("bigint"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), status.alias("status")
    )
