"""Label files (``label.txt``) and vocabulary files (``word_to_index.json``).

A label file holds one label per line; a label's id is its 0-based line number and
reading strips trailing whitespace. A vocabulary file is one JSON object mapping each
word to its id. Both dictionaries are small by construction (the class set, a capped
vocabulary), so each is written as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.functions.text import rstrip_ws
from embag.sources.corpus import read_numbered_lines

LABEL_FILE = "label.txt"
VOCAB_FILE = "word_to_index.json"


def write_label_file(labels: DataFrame, folder: str) -> str:
    """Write ``(label_id, label)`` as ``<folder>/label.txt``, one label per line in id order.

    Ids must be 0..k-1 so that line numbers reproduce them.
    """
    path = f"{folder.rstrip('/')}/{LABEL_FILE}"
    (
        labels.select("label_id", "label")
        .coalesce(1)
        .sortWithinPartitions("label_id")
        .select("label")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )
    return path


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """``(label_id, label)`` of a label file or folder of label files."""
    lines = read_numbered_lines(spark, path)
    return lines.select(F.col("line_id").alias("label_id"), rstrip_ws("line").alias("label"))


def write_vocab_file(vocab: DataFrame, folder: str) -> str:
    """Write ``(word, word_id)`` as one JSON object in ``<folder>/word_to_index.json``."""
    path = f"{folder.rstrip('/')}/{VOCAB_FILE}"
    entries = F.array_sort(F.collect_list(F.struct(F.col("word_id").alias("k"), F.col("word").alias("w"))))
    obj = vocab.agg(entries.alias("e")).select(
        F.to_json(F.map_from_entries(F.transform("e", lambda x: F.struct(x["w"], x["k"])))).alias("value")
    )
    obj.coalesce(1).write.mode("overwrite").text(path)
    return path


def read_vocab_file(spark: SparkSession, path: str) -> DataFrame:
    """``(word, word_id)`` from a vocabulary file written as one JSON object."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.explode(F.from_json("value", "map<string,bigint>")).alias("word", "word_id"))
