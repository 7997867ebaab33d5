"""Label index, token counts and the capped vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embag.functions.text import tokenize

PAD, UNK = "[PAD]", "[UNK]"
PAD_ID, UNK_ID = 0, 1
RESERVED = [(PAD, PAD_ID), (UNK, UNK_ID)]

# First occurrences are ordered by one exact decimal(38,0) key packing (file rank, line
# number, token position): ``(file_rank * 2^40 + line_no) * 2^31 + tpos``. Token
# positions are below 2^31 because Spark arrays are, line numbers below 2^40, and the
# key stays below 10^38 for up to 2^55 files, so first occurrences aggregate with a hash
# aggregate (decimal buffers are mutable) instead of a sort over all tokens.
_POS_SHIFT = 2**31
_LINE_SHIFT = 2**40


def occurrence_key(row_pos: str = "pos", token_pos: str = "tpos"):
    return (F.col(row_pos).cast("decimal(38,0)") * F.lit(_POS_SHIFT) + F.col(token_pos)).cast("decimal(38,0)")


def file_ranks(corpus: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``(file_name, file_rank)``: distinct files numbered in name order. The table has one
    row per file, so its numbering pass is small."""
    files = corpus.select(file_col).distinct()
    return files.select(file_col, (F.row_number().over(Window.orderBy(file_col)) - 1).cast("bigint").alias("file_rank"))


def with_line_order_key(corpus: DataFrame, file_col: str = "file_name", line_col: str = "line_no",
                        out: str = "pos") -> DataFrame:
    """Add ``out``: a number that orders rows as (file name, line number), not a dense rank."""
    ranked = corpus.join(file_ranks(corpus, file_col), file_col, "inner")
    key = (F.col("file_rank").cast("decimal(38,0)") * F.lit(_LINE_SHIFT) + F.col(line_col)).cast("decimal(38,0)")
    return ranked.withColumn(out, key).drop("file_rank")


def build_label_index(corpus: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label_id, label)``: distinct labels numbered from 0 in code point order.

    Spark compares strings by their UTF-8 bytes, which is code point order. The label
    set is the class set of the model, so the final numbering pass is over a small table.
    """
    labels = corpus.select(F.col(label_col).alias("label")).distinct()
    return labels.select(
        (F.row_number().over(Window.orderBy("label")) - 1).cast("bigint").alias("label_id"), "label"
    )


def token_occurrences(ordered_corpus: DataFrame, text_col: str = "text", max_len: int | None = None) -> DataFrame:
    """One row per token occurrence: ``row_id, pos, tpos, word``."""
    tokens = tokenize(text_col)
    if max_len is not None:
        tokens = F.slice(tokens, 1, max_len)
    return ordered_corpus.select("row_id", "pos", F.posexplode(tokens).alias("tpos", "word"))


def word_counts(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n, first_row, first_pos, first_key)`` over untruncated texts.

    ``corpus`` carries ``row_id`` and either ``pos`` (a number ordering rows in file
    order) or ``file_name`` and ``line_no``, from which such a number is derived without
    ranking every row. ``first_key`` orders first occurrences (file order, then position
    in the row).
    """
    if "pos" not in corpus.columns:
        corpus = with_line_order_key(corpus)
    occ = token_occurrences(corpus, text_col).withColumn("key", occurrence_key())
    agg = occ.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("key").alias("first_key"),
        F.min_by("row_id", "key").alias("first_row"),
    )
    return agg.select(
        "word",
        "n",
        "first_row",
        (F.col("first_key") % F.lit(_POS_SHIFT)).cast("bigint").alias("first_pos"),
        "first_key",
    )


def build_vocab(counts: DataFrame, vocab_size: int = 10000) -> DataFrame:
    """``(word, word_id)``: '[PAD]'=0, '[UNK]'=1, then the ``vocab_size - 2`` most frequent
    other tokens with ids from 2, by count descending and then earlier first occurrence.

    The top-k runs as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition, so no task sees more than a bounded number of words.
    """
    if vocab_size < 2:
        raise ValueError("vocab_size must be at least 2")
    spark = counts.sparkSession
    reserved = spark.createDataFrame(RESERVED, "word string, word_id bigint")
    k = vocab_size - 2
    if k == 0:
        return reserved
    top = (
        counts.where(~F.col("word").isin(PAD, UNK))
        .orderBy(F.desc("n"), F.asc("first_key"))
        .limit(k)
    )
    ranked = top.select(
        "word", (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("first_key"))) + 1).cast("bigint").alias("word_id")
    )
    return reserved.unionByName(ranked)


def vocab_from_corpus(ordered_corpus: DataFrame, vocab_size: int = 10000) -> DataFrame:
    return build_vocab(word_counts(ordered_corpus), vocab_size)


def reserved_vocab(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RESERVED, "word string, word_id bigint")
