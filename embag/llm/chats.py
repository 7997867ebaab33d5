"""Chat logs as training texts, without snapshots of conversations that went on.

A chat service often logs a conversation again after every turn. Such a snapshot is a
prefix of a longer conversation. Each turn gets a hash of all turns up to it, so a
snapshot's last hash is found among the earlier hashes of the longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from embag.llm.inputs import input_table

START, END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``(conv, place, size, prefix)`` per distinct turn: a 128-bit hash of the turns up to it.

    Turns are hashed with their place, so the running XOR depends on their order.
    """
    said = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("a"), F.xxhash64(F.lit(1), F.coalesce(text_col, F.lit(""))).alias("b"))
    conv = W.partitionBy("conv")
    placed = said.distinct().withColumn("place", F.row_number().over(conv.orderBy("turn", "role", "a", "b")))
    so_far = conv.orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    return placed.select("conv", "place", F.count(F.lit(1)).over(conv).alias("size"), F.struct(
        F.bit_xor(F.xxhash64("place", "role", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("place", "role", "b")).over(so_far).alias("b")).alias("prefix"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``(conv)`` of the conversations that no longer one begins with; of equal ones, the smallest id."""
    ends = prefixes.where("place = size").groupBy("size", "prefix").agg(F.min("conv").alias("conv"))
    inner = prefixes.where("place < size").select(F.col("place").alias("size"), "prefix").distinct()
    return ends.join(inner, ["size", "prefix"], "left_anti").select("conv")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, n_turns long, text)`` per conversation that isn't the beginning of another.

    Turns are in order of their number. Turns with equal numbers are ordered by role and
    text, repeated rows count once, null roles and texts are empty. Rows without a
    conversation id belong to no conversation and give no text.
    """
    kept = maximal_conversations(turn_prefixes(turns, id_col, turn_col, role_col, text_col))
    said = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("a"), F.coalesce(text_col, F.lit("")).alias("text")).alias("said"))
    chats = said.join(kept, "conv", "left_semi").groupBy("conv").agg(F.array_sort(F.collect_set("said")).alias("said"))
    lines = F.transform("said", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n")))
    return chats.select(F.col("conv").alias(id_col), F.size("said").cast("long").alias("n_turns"), F.array_join(lines, "").alias("text"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete conversation as one marked-up text."""
    return format_chats(input_table(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))
