"""Which tokens of one tokenizer stand for which tokens of another.

A model that learns from another one with a different tokenizer needs to know which of its
tokens cover the same text. Each text is tokenised whole by both tokenizers. Where a token
of either ends and the next one begins with a space in both, their shared end is an anchor.
Anchors cut a text into short windows of token ids, most of which are single words and come
again and again, so a worker aligns each distinct window once and remembers it by its ids.
Within a window, every byte at which tokens of both end closes a group; all tokens of a
group are linked to each other.

Links are counted over the corpus: a pair's count is the number of texts that link it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from embag.llm.inputs import input_table, text_runs
from embag.session import cut_lineage, job_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies of this kind cut texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of ids is one number: the first tokenizer's id above this many bits of the second's.
ID_BITS = 15
# Stands between both tokenizers' ids of a window.
BAR = 0xFFFF
# Groups with more links than this are linked by distinct tokens.
WIDE = 256
# Text tokenised at once; its ids take some thirty times its size.
RUN_BYTES = 1 << 19
# Distinct windows a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 200_000
# Pairs counted in a task before they are passed on, which bounds its memory.
COUNTED = 1 << 22
# Most pairs whose counts every task gets, 13 bytes each; the counts of others are joined.
SHARED_PAIRS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary in a ``tokenizers`` file. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"] for t in model["added_tokens"]}
        vocabulary, letters = model["model"]["vocab"], byte_letters()
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        if model["normalizer"] is None and all(vocabulary[a + b] == 256 + i for i, (a, b) in enumerate(merges)):
            # Ids in the order of the merges are ranks, which the faster library takes.
            ranks = {self.bytes_of[i]: i for t, i in vocabulary.items() if t not in special}
            self.encode = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            own = Tokenizer.from_file(path)
            own.encode_special_tokens = True
            self.encode = lambda text: own.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Aligner:
    """Aligns texts under two tokenizers and remembers the windows it has seen."""

    def __init__(self, byte_path: str, piece_path: str):
        self.tokens, self.pieces = ByteTokens(byte_path), PieceTokens(piece_path)
        both = (self.tokens.bytes_of, self.pieces.bytes_of)
        if len(both[0]) > BAR or len(both[1]) > 1 << ID_BITS:
            raise ValueError("the vocabularies have too many tokens for pairs of 31 bits")
        self.sizes = tuple(np.array([len(b) for b in of]) for of in both)
        self.spaced = tuple(np.array([b[:1] == b" " for b in of]) for of in both)
        first, second = (list(map(str, range(len(of)))) for of in both)
        # Ids spelled with the sign after them: within a group, and at its end.
        self.signs = [x + end for names, ends in ((first, ",|"), (second, ",;")) for end in ends for x in names]
        self.widths = np.array(list(map(len, self.signs)))
        self._forget()

    def _forget(self) -> None:
        """Start the memory of windows afresh: their places by ids, and by place their groups spelled
        out, numbers of groups and links, and linked pairs with their links, each in a row."""
        self.known: dict[bytes, int] = {}
        self.spelled: list[str] = []
        self.groups, self.links, self.starts, self.counts, self.pairs, self.times = np.zeros((6, 0), np.int64)

    def _learn(self, windows: list[bytes]) -> None:
        """Align distinct windows, side by side; each holds the first tokenizer's ids, ``BAR`` and the second's."""
        ids = np.frombuffer(b"".join(windows), np.uint16).astype(np.int64)
        window = np.repeat(np.arange(len(windows)), np.array([len(w) // 2 for w in windows]))
        after = np.cumsum(ids == BAR) > window
        sides = [np.flatnonzero(~after), np.flatnonzero(after & (ids != BAR))]
        ends = [np.cumsum(size[ids[side]]) for size, side in zip(self.sizes, sides, strict=True)]
        at = np.searchsorted(ends[1], ends[0])
        closed = [ends[1][at] == ends[0], np.zeros(len(ends[1]), bool)]
        closed[1][at[closed[0]]] = True
        group = [np.cumsum(c) - c for c in closed]
        sizes = [np.bincount(g) for g in group]
        place = window[sides[0][closed[0]]]

        # The groups spelled out, token after token.
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        steps = np.cumsum([0, *(len(of.bytes_of) for of in (self.tokens, self.tokens, self.pieces))])
        last = [np.diff(g, append=-1) != 0 for g in group]
        signs = np.concatenate([ids[side] + steps[2 * i + end] for i, (side, end) in enumerate(zip(sides, (x.astype(int) for x in last), strict=True))])
        spelled = "".join(map(self.signs.__getitem__, signs[order].tolist()))
        widths = np.bincount(np.concatenate([window[s] for s in sides]), self.widths[signs], len(windows)).astype(np.int64)
        cuts = [0, *np.cumsum(widths).tolist()]
        self.spelled += [spelled[i:j - 1] for i, j in zip(cuts, cuts[1:], strict=False)]

        # Links of narrow groups one by one, those of wide ones by distinct tokens.
        begins = [np.cumsum(n) - n for n in sizes]
        wide = sizes[0] * sizes[1] > WIDE
        own = np.flatnonzero(~wide[group[0]])
        times = sizes[1][group[0][own]]
        other = np.arange(times.sum()) + np.repeat(begins[1][group[0][own]] - np.cumsum(times) + times, times)
        found = [(np.repeat(window[sides[0][own]], times), np.repeat(ids[sides[0][own]], times) << ID_BITS | ids[sides[1][other]], np.ones(len(other), np.int64))]
        for g in np.flatnonzero(wide).tolist():
            (i, n), (j, m) = (np.unique(ids[side[b[g]:b[g] + size[g]]], return_counts=True) for side, b, size in zip(sides, begins, sizes, strict=True))
            found.append((np.full(len(i) * len(j), place[g]), (i[:, None] << ID_BITS | j).ravel(), np.outer(n, m).ravel()))
        where, pairs, links = map(np.concatenate, zip(*found, strict=True))
        keys, which = np.unique(where << 31 | pairs, return_inverse=True)
        counts = np.bincount(keys >> 31, minlength=len(windows))
        self.known.update(zip(windows, range(len(self.known), len(self.known) + len(windows)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = np.concatenate([self.pairs, keys & (1 << 31) - 1])
        self.times = np.concatenate([self.times, np.bincount(which, links).astype(np.int64)])
        self.groups = np.concatenate([self.groups, np.bincount(place, minlength=len(windows))])
        self.links = np.concatenate([self.links, np.bincount(place, sizes[0] * sizes[1], len(windows)).astype(np.int64)])

    def tokenise(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of each text; none for texts that are null, empty or not spelled exactly by both."""
        found = []
        for text, second in zip(texts, self.pieces.model.encode([t or "" for t in texts], num_threads=1), strict=True):
            first = self.tokens.encode(" " + text) if text else []
            whole = (" " + text).encode() if text else b""
            same = all(b"".join(map(t.bytes_of.__getitem__, ids)) == whole for t, ids in ((self.tokens, first), (self.pieces, second)))
            found.append((first, second) if text and same else ([], []))
        return found

    def windows(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each window starts among the first tokenizer's ids, and its place in the memory."""
        starts, at = [], []
        for ids, size, spaced in zip((first, second), self.sizes, self.spaced, strict=True):
            at.append(np.flatnonzero(spaced[ids]))
            starts.append((np.cumsum(size[ids]) - size[ids])[at[-1]])
        if not len(starts[0]):
            return np.zeros((2, 0), np.int64)
        near = np.minimum(np.searchsorted(starts[1], starts[0]), len(starts[1]) - 1)
        anchors = starts[1][near] == starts[0]
        begins, others = at[0][anchors], at[1][near[anchors]]
        # Both sides' ids in one row, window by window.
        window = [np.zeros(len(ids), np.int64) for ids in (first, second)]
        window[0][begins[1:]] = window[1][others[1:]] = 1
        row = np.full(len(first) + len(second) + len(begins), BAR, np.uint16)
        row[np.arange(len(first)) + np.append(others, 0)[places := np.cumsum(window[0])] + places] = first
        row[np.arange(len(second)) + np.append(begins[1:], len(first))[places := np.cumsum(window[1])] + places + 1] = second
        cuts = (2 * (np.append(begins, len(first)) + np.append(others, len(second)) + np.arange(len(begins) + 1))).tolist()
        row = row.tobytes()
        keys = [row[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]
        if len(self.known) > REMEMBERED:
            self._forget()
        found = list(map(self.known.get, keys))
        if None in found:
            self._learn(list({k for k, place in zip(keys, found, strict=True) if place is None}))
            found = map(self.known.__getitem__, keys)
        return begins, np.fromiter(found, np.int64, len(keys))


@lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<long>"


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row``, ``id_col``, numbers of tokens, groups and links, the
    digest of the groups, and the linked pairs with their numbers of links.

    Null and empty texts, and texts that a tokenizer can't spell byte for byte, have no
    tokens. The model files are sent to the workers, so only the driver needs to see them.
    """
    names = [os.path.basename(p) for p in (byte_path, piece_path)]
    for path in (byte_path, piece_path):
        docs.sparkSession.sparkContext.addFile(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*map(SparkFiles.get, names))
        # Numbers rows like Spark's own monotonically increasing ids.
        row = TaskContext.get().partitionId() << 33
        for batch in chain.from_iterable(text_runs(b, 1, RUN_BYTES) for b in batches):
            n = batch.num_rows
            ids = aligner.tokenise(batch.column(1).to_pylist())
            sizes = [np.array([len(x[side]) for x in ids]) for side in (0, 1)]
            first, second = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64) for side in (0, 1))
            begins, found = aligner.windows(first, second)
            ends = np.searchsorted(begins, np.cumsum(sizes[0]))
            text = np.repeat(np.arange(n), np.diff(ends, prepend=0))
            groups, links = (np.bincount(text, x[found], n).astype(np.int64) for x in (aligner.groups, aligner.links))
            spelled = list(map(aligner.spelled.__getitem__, found.tolist()))
            digests = [hashlib.sha256(";".join(spelled[i:j]).encode()).hexdigest() if i < j else ""
                       for i, j in zip([0, *ends.tolist()], ends.tolist(), strict=False)]
            counts = aligner.counts[found]
            at = np.arange(counts.sum()) + np.repeat(aligner.starts[found] - np.cumsum(counts) + counts, counts)
            text, pairs, times = np.repeat(text, counts), aligner.pairs[at], aligner.times[at]
            keys, which = np.unique(text << 31 | pairs, return_inverse=True)
            total = np.bincount(which, times, len(keys)).astype(np.int64)
            places = pa.array(np.searchsorted(keys >> 31, np.arange(n + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(places, pa.array(x)) for x in ((keys & (1 << 31) - 1).astype(np.int32), total)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n) + row), batch.column(0), *map(pa.array, (*sizes, groups, links)),
                                              pa.array(digests, pa.string()), *lists],
                                             names=["row", id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            row += n

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"row long, `{id_col}` {id_type}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair int, n long, best boolean)``: the texts that link a pair, and whether no pair of its
    first token has more. Tasks count before the shuffle, so a pair of every text moves once a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(n, pa.int64())], names=["pair", "n"])
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy(zero_copy_only=False))
            size += len(held[-1])
            if size > COUNTED:
                yield out()
                held, size = [], 0
        if held:
            yield out()

    counts = cut_lineage(aligned.select("pairs").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    token = F.shiftright("pair", ID_BITS).alias("token")
    most = counts.groupBy(token).agg(F.max("n").alias("most"))
    return counts.withColumn("token", token).join(most, "token").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def shared_from(counts: DataFrame, most: int) -> int:
    """The least ``n`` that at most ``most`` pairs reach, to within a factor of two."""
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().collect()
    least, above = 62, 0
    for level, size in sorted(levels, reverse=True):
        above += size
        if above > most:
            break
        least = level
    return 1 << least


def add_pair_scores(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id", shared: int = SHARED_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs: the links whose pair is
    the best of its first token, and the sum of the links' counts.

    Every task gets the counts of at most ``shared`` frequent pairs; all others are joined.
    """
    counts = cut_lineage(counts)
    least = shared_from(counts, shared)
    top = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    columns = ["row", id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counted, best = known.value
        for batch in batches:
            own = batch.column("pairs").flatten().to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            met = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = {"n_best": np.zeros(batch.num_rows, np.int64), "count_sum": np.zeros(batch.num_rows, np.int64)}
            np.add.at(sums["n_best"], text[met], times[met] * best[at[met]])
            np.add.at(sums["count_sum"], text[met], times[met] * counted[at[met]])
            rest = [pa.ListArray.from_arrays(pa.array(np.searchsorted(text[~met], np.arange(batch.num_rows + 1)), pa.int32()), pa.array(x[~met]))
                    for x in (own, times)]
            yield pa.RecordBatch.from_arrays([*(pa.array(sums[c]) if c in sums else batch.column(c) for c in columns), *rest],
                                             names=[*columns, "pairs", "times"])

    types = dict(aligned.dtypes) | {"n_best": "long", "count_sum": "long"}
    judged = aligned.mapInArrow(judge, ", ".join(f"`{c}` {types[c]}" for c in [*columns, "pairs", "times"]))
    if least == 1:
        return judged.select(*columns[1:])
    others = judged.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.pairs", "p.times")
    added = others.join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    whole = judged.select(*columns).join(added, "row", "left")
    return whole.withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))).withColumn(
        "count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).select(*columns[1:])


def align_corpus(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's alignment with its links judged by the whole corpus; repeated rows count as texts of their own.

    The texts are tokenised once; their pairs are kept in the shared folder for the second pass.
    """
    folder = job_dir(docs.sparkSession, "token_alignment")
    align_texts(docs, byte_path, piece_path, id_col, text_col).write.option("compression", "zstd").parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    return add_pair_scores(aligned, pair_counts(aligned), id_col)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under a byte-level and a SentencePiece vocabulary, aligned. The
    variable TOKENIZER_DIR names the folder of both."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]
    return align_corpus(input_table(spark, data_dir, "documents", "doc_id", "text"), *files)
