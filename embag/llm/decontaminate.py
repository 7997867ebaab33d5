"""Benchmark passages inside training documents, found by winnowing.

A passage counts as leaked when a document holds ``WINDOW`` consecutive words of an item,
or a whole shorter item. Hashing every such window of every document against the items
would move the whole corpus. Winnowing keeps one word-gram hash per window, the smallest;
neighbouring windows mostly keep the same one. Equal windows keep equal hashes, so joining
the kept hashes finds every shared window, and each hit is extended over the windows that
kept it, which are compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.llm.inputs import ascii_lower, input_table
from embag.session import cut_lineage

WINDOW = 10
# Kept hashes of all items are broadcast up to this many rows (about 100 MB), else shuffled.
BROADCAST_ROWS = 2_000_000
# All ASCII characters but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column | str) -> Column:
    """A hash per word of the lower-cased text; null text has no words."""
    words = F.filter(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATORS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _kept(df: DataFrame, length: int) -> DataFrame:
    """Add ``kept_<length>``: for each run of windows of ``length`` words that keep the same
    hash, that hash, the run's first word and the hash of each whole window."""
    gram = (length + 1) // 2
    span = length - gram
    steps = df.withColumn("grams", F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, gram)))),
        F.lit(1), F.greatest(F.size("words") - gram + 1, F.lit(0))))
    steps = steps.withColumn("starts", F.slice("grams", F.lit(1), F.greatest(F.size("grams") - span, F.lit(0))))
    # Two grams cover a window: one at its start and one at its end.
    steps = steps.withColumn("whole", F.transform("starts", lambda g, i: F.xxhash64(g, F.get("grams", i + span))))
    steps = steps.withColumn("least", F.transform("starts", lambda g, i: F.least(g, *(F.get("grams", i + k) for k in range(1, span + 1)))
                                                  if span else g))
    steps = steps.withColumn("turns", F.filter(
        F.transform("least", lambda m, i: F.when((i == 0) | (m != F.get("least", i - 1)), i)), lambda i: i.isNotNull()))
    runs = F.transform("turns", lambda i, n: F.struct(
        F.lit(length).alias("length"), F.get("least", i).alias("hash"), i.alias("start"),
        F.slice("whole", i + 1, F.coalesce(F.get("turns", n + 1), F.size("whole")) - i).alias("windows")))
    return steps.withColumn(f"kept_{length}", runs).drop("grams", "starts", "whole", "least", "turns")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(item, length, hash, window)`` for every window of every item that has words."""
    rows = items.select(F.col(id_col).cast("string").alias("item"), word_hashes(text_col).alias("words")).where(F.size("words") > 0)
    rows = cut_lineage(rows.withColumn("length", F.least(F.size("words"), F.lit(window))))
    lengths = sorted(r[0] for r in rows.select("length").distinct().collect())
    parts = [_kept(rows.where(F.col("length") == n), n).select("item", F.explode_outer(f"kept_{n}").alias("run")) for n in lengths]
    if not parts:
        return rows.select("item", "length", F.lit(0).cast("long").alias("hash"), F.lit(0).cast("long").alias("window"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select("item", "run.length", "run.hash", F.explode("run.windows").alias("window")).distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id_col, n_words, n_hit, items array<string>)`` per row of ``docs``.

    ``n_hit`` counts the words inside any shared window, ``items`` lists the items that
    share one, sorted. Null and empty texts have no words. Repeated rows give a row each;
    rows with the same id but other texts stay apart. Items without words never match, and
    with no items at all nothing does.
    """
    leaks = cut_lineage(item_windows(items, item_id_col, item_text_col, window))
    lengths = sorted(r[0] for r in leaks.select("length").distinct().collect())
    hashes = leaks.select("length", "hash").distinct()
    small = leaks.count() <= BROADCAST_ROWS
    sized = F.broadcast if small else (lambda df: df)

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), word_hashes(text_col).alias("words"))
    for n in lengths:
        rows = _kept(rows, n)
    # The first entry stands for the row itself, so that documents without hits stay.
    own = F.array(F.struct(F.lit(0).alias("length"), F.lit(None).cast("long").alias("hash"), F.size("words").alias("start"),
                           F.array().cast("array<bigint>").alias("windows")))
    # The outer form, because a plain explode adds a filter that repeats the array's whole computation.
    runs = rows.select("id", "text_hash", F.explode_outer(F.concat(own, *(F.col(f"kept_{n}") for n in lengths))).alias("run"))
    runs = runs.select("id", "text_hash", "run.*")
    met = runs.join(sized(hashes.withColumn("met", F.lit(True))), ["length", "hash"], "left").where("met OR length = 0")
    windows = met.select("id", "text_hash", "length", "start", F.posexplode_outer("windows").alias("at", "window"))
    shared = windows.join(sized(leaks.select("length", "window", "item").distinct()), ["length", "window"], "left")
    found = shared.where("item IS NOT NULL OR length = 0").groupBy("id", "text_hash").agg(
        F.count_if(F.col("length") == 0).alias("copies"),
        F.max(F.when(F.col("length") == 0, F.col("start"))).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("length") > 0, F.struct((F.col("start") + F.col("at")).alias("first"), "length"))).alias("hits"),
        F.sort_array(F.collect_set("item")).alias("items"))
    words = F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["first"] + h["length"] - 1)))
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select(F.col("id").alias(id_col), "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that share a window with an item. Rows without an id
    can't be told apart and stay."""
    found = benchmark_overlap(docs, items, id_col, text_col, window=window)
    return docs.join(found.where("n_hit > 0").select(id_col).distinct(), id_col, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in benchmark passages, and the items they come from."""
    found = benchmark_overlap(input_table(spark, data_dir, "documents", "doc_id", "text"),
                              input_table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
