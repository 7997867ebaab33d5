"""Scoring texts with a language model that mixes hashed-context bit predictors.

A text is spelled as its lower-cased tokens with single spaces between them and an end. Its
bytes are predicted bit by bit, across tokens: contexts of one to five bytes each predict 0
or 1 from how often both followed them in the corpus, in hashed tables of a fixed size. A
logistic mixer adds their log-odds with weights that a gate picks by the longest context
known and how often it was seen, and a last table corrects the mixer's systematic errors.

A prediction depends on the last bytes alone, and most runs of six bytes come again and
again. So the corpus is first reduced to its distinct windows of six bytes and how often each
occurs. They fill the tables, and the mixer's weights are a logistic regression over all of
them, in a few passes. A task that scores texts works on each distinct window once, too.

Beside it stands a plain base: token frequencies with one added. Frequent tokens are known
to every task, and only occurrences of the others are joined with their counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.llm.inputs import fold, input_table, text_runs
from embag.session import cut_lineage, job_dir

FOLDS, HELD_OUT = 7, 2
# A token that no text contains, as it is white space. It also stands before each text.
END = b"\n"
# Context lengths in bytes.
ORDERS = (1, 2, 3, 4, 5)
LONGEST = max(ORDERS)
# Table sizes in bits: longer contexts take more values.
TABLE_BITS = (16, 19, 20, 21, 22)
*STARTS, SLOTS = np.cumsum([0, *(1 << bits for bits in TABLE_BITS)]).tolist()
# Slots summed by one task.
BLOCK = 1 << 18
# Tables of so many tasks are summed at a time.
MERGED = 32
# Windows that a task holds before it passes them on, which bounds its memory.
HELD_WINDOWS = 2_000_000
# Passes over the windows to fit the mixer; more hardly change its weights.
MIXER_PASSES = 5
# Weight sets of the mixer, and levels of its output that are corrected apart.
GATES, LEVELS = 8 * len(ORDERS), 33
# The most frequent tokens are known to every task.
FREQUENT_TOKENS = 200_000
# Distinct tokens a task counts before it passes the counts on, which bounds its memory.
COUNTED = 500_000
# Text handled at once.
RUN_BYTES = 3 << 20
# Spark's seed for hashes.
HASH_SEED = 42
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def tokens_of(text: pa.StringScalar) -> list[bytes]:
    """``bytes.lower`` and ``bytes.split`` know only ASCII letters and white space."""
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """``(window, text)`` of every byte of the spelled texts: the byte below the five before it."""
    spelled = [END * LONGEST + b" ".join(tokens) + END for tokens in texts]
    flat = np.frombuffer(b"".join(spelled), np.uint8).astype(np.uint64)
    sizes = np.array([len(s) for s in spelled], np.int64)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    window = flat.copy()
    for back in range(1, LONGEST + 1):
        window[back:] |= flat[:-back] << np.uint64(8 * back)
    own = np.ones(len(flat), bool)
    own[((np.cumsum(sizes) - sizes)[:, None] + np.arange(LONGEST)).ravel()] = False
    return window[own], text[own]


def bit_slots(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``slots[order, bit]`` and ``bits[bit]`` of the windows' last bytes."""
    byte, bit = window & np.uint64(255), np.arange(8, dtype=np.uint64)
    node = (((byte[:, None] | np.uint64(256)) >> (np.uint64(8) - bit)) * SPREAD)
    slots = np.empty((len(ORDERS), len(window), 8), np.int64)
    for i, (order, size, start) in enumerate(zip(ORDERS, TABLE_BITS, STARTS, strict=True)):
        context = (window >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)) * MIX
        slots[i] = ((((context ^ context >> np.uint64(29))[:, None] + node) * MIX) >> np.uint64(64 - size)).astype(np.int64) + start
    return slots.reshape(len(ORDERS), -1), ((byte[:, None] >> (np.uint64(7) - bit)) & np.uint64(1)).ravel().astype(np.int8)


def log_odds(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The predictions and the magnitudes (0 to 7) of counts ``seen[value, ...]``."""
    return np.log((seen[1] + 0.1) / (seen[0] + 0.1)).astype(np.float32), np.minimum(np.log2(1 + seen.sum(axis=0)), 7).astype(np.uint8)


def gates(often: np.ndarray) -> np.ndarray:
    """The weight set of each bit: its longest context seen before, and how often that was seen."""
    gate = often[0]
    for i in range(1, len(often)):
        gate = np.where(often[i] > 0, often[i] + np.uint8(8 * i), gate)
    return gate


def _bucket(logit: np.ndarray) -> np.ndarray:
    return np.clip(np.round(logit * 2).astype(np.int64) + 16, 0, 32)


class Model(NamedTuple):
    """A slot's log-odds and how often it was seen, mixer weights per gate, and the correction per gate and output."""

    odds: np.ndarray
    often: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def bits(self, window: np.ndarray) -> np.ndarray:
        """The information, in bits, of each window's last byte after the others."""
        found = np.empty(len(window))
        for start in range(0, len(window), 1 << 14):
            slots, bits = bit_slots(window[start:start + (1 << 14)])
            gate = gates(self.often[slots])
            logit = np.zeros(len(bits), np.float32)
            for own, weight in zip(slots, self.weights.T, strict=True):
                logit += self.odds[own] * weight[gate]
            logit = np.clip(logit, -12, 12)
            logit += self.refined[gate, _bucket(logit)]
            wrong = np.logaddexp(np.float32(0), np.where(bits == 1, -logit, logit).astype(np.float32))
            found[start:start + (1 << 14)] = wrong.reshape(-1, 8).sum(axis=1, dtype=float) / math.log(2)
        return found

    def text_bits(self, texts: list[list[bytes]]) -> np.ndarray:
        """The information of each text; at most 65,536 texts at a time."""
        window, text = windows(texts)
        # The text's number fits below the six bytes, so one plain sort brings equal windows together.
        packed = np.sort(window << np.uint64(16) | text)
        window, text = packed >> np.uint64(16), (packed & np.uint64(0xFFFF)).astype(np.int64)
        first = np.diff(window, prepend=~window[:1]) != 0
        return np.bincount(text, self.bits(window[first])[np.cumsum(first) - 1], len(texts))


def mixer_sums(counts: np.ndarray, window: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``[gate, sum]`` over the bits of all windows, each taken ``times`` times: the mixer's loss under
    ``weights`` with its first and second derivatives; then, by level of the output, the ones found,
    the ones expected and the bits.

    The counts hold the windows themselves, so one occurrence is taken out before each
    prediction; else no context would ever look new.
    """
    n = len(ORDERS)
    sums, levels = np.zeros((GATES, 1 + n + n * n)), np.zeros((3, GATES * LEVELS))
    for start in range(0, len(window), 1 << 13):
        slots, bits = bit_slots(window[start:start + (1 << 13)])
        inputs, often = log_odds(np.maximum(counts[:, slots] - np.stack([bits == 0, bits == 1])[:, None], 0))
        gate = gates(often)
        order = np.argsort(gate, kind="stable")
        gate, bits, inputs = gate[order], bits[order], inputs[:, order].astype(float)
        weight = np.repeat(times[start:start + (1 << 13)], 8)[order].astype(float)
        logit = np.clip((inputs * weights.T[:, gate]).sum(axis=0), -12, 12)
        chance = 1 / (1 + np.exp(-logit))
        at = gate.astype(np.int64) * LEVELS + _bucket(logit)
        for total, value in zip(levels, (weight * bits, weight * chance, weight), strict=True):
            total += np.bincount(at, value, len(total))
        loss, slope, bend = -weight * np.log(np.where(bits == 1, chance, 1 - chance)), weight * (chance - bits), weight * chance * (1 - chance)
        ends = np.searchsorted(gate, np.arange(GATES + 1))
        for g in np.unique(gate).tolist():
            own = slice(ends[g], ends[g + 1])
            x = inputs[:, own]
            sums[g] += np.concatenate([[loss[own].sum()], x @ slope[own], ((x * bend[own]) @ x.T).ravel()])
    return np.hstack([sums, *levels.reshape(3, GATES, LEVELS)])


def fit_weights(counts: np.ndarray, sums_under: Callable[[np.ndarray], np.ndarray]) -> Model:
    """Fit every gate's weights by Newton's method, then the correction. ``sums_under(weights)`` gives
    the ``mixer_sums`` of the whole corpus."""
    n = len(ORDERS)
    # At first, only the longest known context counts. Gates that are hardly used stay close to that.
    first = np.repeat(np.eye(n), 8, axis=0)
    best, least, kept, tried = first, np.full(GATES, np.inf), None, first
    for _ in range(MIXER_PASSES):
        sums = sums_under(tried)
        off = tried - first
        loss = sums[:, 0] + (off ** 2).sum(axis=1) / 2
        better = loss <= least
        kept = sums if kept is None else np.where(better[:, None], sums, kept)
        slope = sums[:, 1:1 + n] + off
        bend = sums[:, 1 + n:1 + n + n * n].reshape(-1, n, n) + np.eye(n)
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        # A step that went too far is halved.
        best, tried = np.where(better[:, None], tried, best), np.where(better[:, None], tried - step, (best + tried) / 2)
        least = np.minimum(loss, least)
    hits, expected, spread = np.split(kept[:, 1 + n + n * n:], 3, axis=1)
    odds = lambda ones: np.log((ones + 0.5) / (np.maximum(spread - ones, 0) + 0.5))
    refined = np.where(spread > 20, np.clip(odds(hits) - odds(expected), -2, 2), 0.0)
    # Rounded, as sums differ in their last digits with the order of the rows.
    return Model(*log_odds(counts), best.round(4).astype(np.float32), refined.round(4).astype(np.float32))


def fit_mixer(counts: np.ndarray, window: np.ndarray) -> Model:
    """The model of windows that fit in memory."""
    distinct, times = np.unique(window, return_counts=True)
    return fit_weights(counts, lambda weights: mixer_sums(counts, distinct, times, weights))


def _runs(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(text_runs(b, column, RUN_BYTES) for b in batches)


TABLE_PARTS = "at int, part int, counts binary"


def distinct_windows(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``(window, times)``: every distinct window of all rows and how often it occurs, stored in the job folder."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            window, times = (np.concatenate(part) for part in zip(*held, strict=True))
            order = np.argsort(window)
            window = window[order]
            first = np.flatnonzero(np.diff(window, prepend=~window[:1]))
            return pa.RecordBatch.from_arrays([pa.array(window[first].astype(np.int64)), pa.array(np.add.reduceat(times[order], first))], names=["window", "times"])
        held = []
        for run in _runs(batches, 0):
            held.append(np.unique(windows([tokens_of(t) for t in run.column(0)])[0], return_counts=True))
            if sum(len(window) for window, _ in held) > HELD_WINDOWS:
                yield out()
                held = []
        if held:
            yield out()

    folder = job_dir(texts.sparkSession, "language_model_windows")
    found = texts.select(text_col).mapInArrow(count, "window long, times long").groupBy("window").agg(F.sum("times").alias("times"))
    found.sortWithinPartitions("window").write.parquet(folder)
    return texts.sparkSession.read.schema("window long, times long").parquet(folder)


def window_bits(found: DataFrame) -> np.ndarray:
    """``[value, slot]``: how often 0 and 1 followed each hashed context in ``distinct_windows``.

    Each task passes on its own tables, compressed; they are summed in steps of ``MERGED``,
    so no task holds more than that many parts of one block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SLOTS), np.int64)
        flat = seen.reshape(-1)
        for batch in batches:
            window, times = (c.to_numpy() for c in batch.columns)
            for start in range(0, len(window), 1 << 15):
                slots, bits = bit_slots(window[start:start + (1 << 15)].astype(np.uint64))
                often, value = np.repeat(times[start:start + (1 << 15)], 8), bits.astype(np.int64) * SLOTS
                for own in slots:
                    np.add.at(flat, own + value, often)
        starts = [at for at in range(0, SLOTS, BLOCK) if seen[:, at:at + BLOCK].any()]
        packed = [zstandard.compress(seen[:, at:at + BLOCK].tobytes(), 1) for at in starts]
        part = np.full(len(starts), TaskContext.get().partitionId(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array(part), pa.array(packed, pa.binary())], names=["at", "part", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zstandard.decompress(c), np.int64) for c in parts["counts"])
        return pd.DataFrame({"at": parts["at"].iloc[:1], "part": parts["part"].iloc[:1] // MERGED, "counts": [zstandard.compress(total.tobytes(), 1)]})

    parts, tables = found.mapInArrow(count, TABLE_PARTS), found.rdd.getNumPartitions()
    while tables > 1:
        parts, tables = parts.groupBy("at", F.floor(F.col("part") / MERGED)).applyInPandas(add, TABLE_PARTS), -(-tables // MERGED)
    counts = np.zeros((2, SLOTS), np.float32)
    for at, _, packed in parts.toLocalIterator():
        counts[:, at:at + BLOCK] = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(2, -1)
    return counts


def bit_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """``[value, slot]``: how often 0 and 1 followed each hashed context in all rows."""
    return window_bits(distinct_windows(texts, text_col))


def learn_model(docs: DataFrame, text_col: str = "text") -> Model:
    """The model of all rows of ``docs``. What reaches the driver has a fixed size: the hashed tables
    and the sums of each pass."""
    found = distinct_windows(docs, text_col)
    counts = window_bits(found)
    known = docs.sparkSession.sparkContext.broadcast(counts)

    def sums_under(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(mixer_sums(known.value, b.column(0).to_numpy().astype(np.uint64), b.column(1).to_numpy(), weights) for b in batches)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

        sums = np.zeros((GATES, 1 + len(ORDERS) + len(ORDERS) ** 2 + 3 * LEVELS))
        found_sums = found.mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        sums.reshape(-1)[found_sums["at"].to_numpy()] = found_sums["total"].to_numpy()
        return sums

    model = fit_weights(counts, sums_under)
    known.destroy()
    return model


def token_counts(docs: DataFrame, text_col: str = "text", learn_col: str = "learn") -> DataFrame:
    """``(token binary, seen long, learned long)``: occurrences in all rows and in those with ``learn_col``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(seen.values(), pa.int64()),
                                               pa.array([learned[t] for t in seen], pa.int64())], names=["token", "seen", "learned"])
        seen, learned = Counter(), Counter()
        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                tokens = [*tokens_of(text), END]
                seen.update(tokens)
                if learn:
                    learned.update(tokens)
                if len(seen) > COUNTED:
                    yield out()
                    seen, learned = Counter(), Counter()
        yield out()

    found = docs.select(text_col, learn_col).mapInArrow(count, "token binary, seen long, learned long")
    return found.groupBy("token").agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))


def frequent_from(counted: DataFrame, most: int) -> int:
    """The least ``seen`` that at most ``most`` rows reach, to within a tenth.

    Found from a histogram, since a global top-k would send every task's own to the driver.
    """
    step = 8
    level = F.floor(F.log2("seen") * step).alias("level")
    least, above = 62 * step, 0
    for at, n in sorted(counted.groupBy(level).count().collect(), reverse=True):
        above += n
        if above > most:
            break
        least = at
    return math.ceil(2 ** (least / step))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_col: str = "learn") -> DataFrame:
    """``(id_col, learn_col, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)`` per row.

    The model learns from the rows with ``learn_col``. ``base_score`` is the log10
    probability by add-one token frequencies, ``score`` that by the mixing model, and
    ``bits_per_byte`` the same for a byte of the spelled text. Null and empty texts hold only
    their end. Repeated rows, and rows without an id, are scored each.
    """
    spark = docs.sparkSession
    counted = cut_lineage(token_counts(docs, text_col, learn_col))
    trained, distinct = counted.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    size = float(trained + distinct + 1)
    often = F.col("seen") >= frequent_from(counted, FREQUENT_TOKENS)
    top = counted.where(often).select("token", "learned").toArrow()
    places = {t: i for i, t in enumerate(top["token"].to_pylist())}
    learned = top["learned"].to_numpy().astype(np.int64)
    known = spark.sparkContext.broadcast((places, np.append(learned > 0, False), np.append(np.log10((learned + 1) / size), 0.0)))
    model = spark.sparkContext.broadcast(learn_model(docs.where(learn_col), text_col))
    names = ["row", "id", "learn", "n_tokens", "known", "base", "score", "bits_per_byte", "token"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers rows like Spark's own monotonically increasing ids.
        row = TaskContext.get().partitionId() << 33
        where, is_known, base = known.value
        for run in _runs(batches, 1):
            n = run.num_rows
            texts = [tokens_of(t) for t in run.column(1)]
            bits = model.value.text_bits(texts)
            widths = np.array([sum(map(len, t)) + max(len(t), 1) for t in texts])
            for tokens in texts:
                tokens.append(END)
            sizes = np.array([len(t) for t in texts])
            text, flat = np.repeat(np.arange(n), sizes), list(chain.from_iterable(texts))
            at = np.fromiter(map(where.get, flat, repeat(-1)), np.int64, len(flat))
            columns = [np.arange(n) + row, run.column(0), run.column(2), sizes, np.bincount(text, is_known[at], n).astype(np.int64),
                       np.bincount(text, base[at], n), -bits * math.log10(2), bits / widths]
            yield pa.RecordBatch.from_arrays([*(c if isinstance(c, pa.Array) else pa.array(c) for c in columns), pa.nulls(n, pa.int64())], names=names)
            rare = np.flatnonzero(at < 0)
            if len(rare):
                hashes = np.fromiter((xxhash.xxh64_intdigest(flat[i], HASH_SEED) for i in rare.tolist()), np.uint64, len(rare)).view(np.int64)
                types = (run.column(0).type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(text[rare] + row), *(pa.nulls(len(rare), t) for t in types), pa.array(hashes)], names=names)
            row += n

    id_type = docs.schema[id_col].dataType.simpleString()
    folder = job_dir(spark, "language_model")
    docs.select(id_col, text_col, learn_col).mapInArrow(
        judge, f"row long, id {id_type}, learn boolean, n_tokens long, known long, base double, score double, bits_per_byte double, token long"
    ).write.option("compression", "zstd").parquet(folder)
    scored = spark.read.parquet(folder)
    # Only rare tokens carry a hash; those with equal hashes would count as one.
    others = counted.where(~often).select(F.xxhash64("token").alias("token"), (F.col("learned") > 0).cast("long").alias("k"),
                                          F.log10((F.col("learned") + 1) / F.lit(size)).alias("b"))
    added = scored.where("token IS NOT NULL").select("row", "token").join(others, "token").groupBy("row").agg(F.sum("k").alias("k"), F.sum("b").alias("b"))
    return scored.where("token IS NULL").join(added, "row", "left").select(
        F.col("id").alias(id_col), F.col("learn").alias(learn_col), "n_tokens", (F.col("known") + F.coalesce("k", F.lit(0))).alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("b", F.lit(0.0))).alias("base_score"), "score", "bits_per_byte")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document. One fold is held out of the learning."""
    docs = input_table(spark, data_dir, "documents", "doc_id", "text").withColumn("learn", fold("doc_id", FOLDS) != HELD_OUT)
    return score_texts(docs).withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
