"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's
word shingles. Two texts are near copies when their fingerprints differ in a few bits.
Such pairs are found by the pigeonhole principle: cut in ``blocks`` blocks, fingerprints
that differ in ``d`` bits agree in at least ``blocks - d`` whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.llm.components import connected_components
from embag.llm.inputs import input_table
from embag.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 8
HASH_SEED = 42
# Shingles hashed at once, which bounds a task's memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 without words. ``bytes.lower`` and ``bytes.split`` know
    only ASCII letters and the ASCII white space 0x20 and 0x09-0x0D."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    total, ones = 0, np.zeros(64, np.int64)
    while len(h := np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, CHUNK)), ">u8")):
        total += len(h)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fingerprint long)`` per row; null and empty texts have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column(1)]
            signed = np.array(marks, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=[id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, fingerprint long")


def close_pairs(marks: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``marks(fingerprint)`` must hold each value once, so copies never multiply. A join key
    is the fingerprint without ``max_bits`` of its blocks. The values that share a key
    differ only in those few left-out bits, which bounds a key's group whatever the data.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    part = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    masks = [~sum(part[i] for i in left_out) for left_out in combinations(range(blocks), max_bits)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("masked"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("kept"))
                               for i, m in enumerate(masks))))
    keyed = marks.select(F.col("fingerprint").alias("a"), keys.alias("key")).select("a", "key.masked", "key.kept")
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), ["masked", "kept"])
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b").distinct()


def _signed(bits: int) -> int:
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` bits,
    the row's own included. Rows without words link to each other and to fingerprints near
    zero. Rows that repeat an id give a row each; null ids keep their place and count only
    when a component has no other id.
    """
    marks = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    firsts = cut_lineage(marks.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(close_pairs(firsts.select("fingerprint"), max_bits, blocks))
    rooted = firsts.join(roots, firsts.fingerprint == roots.node, "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.select("fingerprint", "root").join(lowest, "root").drop("root")
    return marks.join(components, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one of smallest id.

    The ids to drop are joined to the texts, so only they move when they are few. Rows
    that repeat a kept id stay, as do rows without an id.
    """
    found = near_copies(docs, id_col, text_col, shingle_words, max_bits)
    return docs.join(found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hex digits, and its group of near copies."""
    found = near_copies(input_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
