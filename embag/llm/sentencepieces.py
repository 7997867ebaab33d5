"""Encoding and decoding text with a SentencePiece model on the ``tokenizers`` library.

The model file is parsed directly; its normaliser, white-space marker, piece scores and
byte fallback are rebuilt as a ``tokenizers`` pipeline. Where no piece spans a word start,
as in models that split at white space, texts are cut at word starts and each distinct
word is encoded once per worker, in multithreaded batches. Every distinct word's ids are
compared with the reference library's; where they differ, the latter's are used. It is also
decoded again: a text whose words all come back does so too, any other is decoded whole.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from embag.llm.inputs import input_table

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
MODEL_FILE = "piece_bpe_32k.model"
# Distinct words a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 400_000
# New words encoded as one string.
JOINED = 64
# Text encoded at once: many new words at a time cost far less each than few.
RUN_BYTES = 4 << 20
# Piece types of the model format.
NORMAL, UNKNOWN, BYTE, USER_DEFINED = 1, 2, 6, 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield tag >> 3, message[at:at + size]
            at += size


class PieceModel:
    """A SentencePiece model: its pieces, scores and settings, rebuilt for encoding."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            parts = list(_fields(f.read()))
        pieces = [dict(_fields(v)) for k, v in parts if k == 1]
        trainer = dict(_fields(next((v for k, v in parts if k == 2), b"")))
        rules = dict(_fields(next((v for k, v in parts if k == 3), b"")))
        self.pieces = [p[1].decode() for p in pieces]
        self.scores = [struct.unpack("<f", p.get(2, bytes(4)))[0] for p in pieces]
        self.types = [p.get(3, NORMAL) for p in pieces]
        self.unigram = trainer.get(3, 1) == 1
        self.byte_fallback = bool(trainer.get(35, 0))
        self.charsmap = rules.get(2, b"")
        self.dummy_prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.whole_words = all(not p[1:].strip(MARK) or MARK not in p[1:] for p in self.pieces)
        self.reference = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalizer = self._normalizer()
        self.tokenizer = self._tokenizer()
        self.bytes_of = [bytes([int(p[3:5], 16)]) if t == BYTE else " ⁇ ".encode() if t == UNKNOWN
                         else b"" if t == 3 else p.replace(MARK, " ").encode()
                         for p, t in zip(self.pieces, self.types, strict=True)]
        self.widths = np.array([len(b) for b in self.bytes_of])
        self.differing = 0
        self._forget()

    def _normalizer(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])

    def _tokenizer(self) -> Tokenizer:
        unknown = self.types.index(UNKNOWN)
        if self.unigram:
            built = Tokenizer(models.Unigram(list(zip(self.pieces, self.scores, strict=True)), unknown, self.byte_fallback))
        else:
            built = Tokenizer(models.BPE({p: i for i, p in enumerate(self.pieces)}, self._merges(),
                                         unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self.byte_fallback))
        built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + [decoders.Strip(" ", 1, 0)] * self.dummy_prefix)
        return built

    def _merges(self) -> list[tuple[str, str]]:
        """Every way to make a piece of two others, best-scored piece first."""
        ids = {p: i for i, p in enumerate(self.pieces)}
        found = []
        for i, (piece, score) in enumerate(zip(self.pieces, self.scores, strict=True)):
            if self.types[i] in (NORMAL, USER_DEFINED):
                cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
                found += [(-score, i, ids[a], ids[b], a, b) for a, b in cuts if a in ids and b in ids]
        return [(a, b) for *_, a, b in sorted(found)]

    def normalize(self, text: str) -> str:
        """The text as pieces spell it, white space as the marker."""
        text = self.normalizer.normalize_str(text) if self.charsmap or self.squeeze else text.replace(" ", MARK)
        return MARK + text if self.dummy_prefix and text else text

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """The texts' piece ids in a row, each text's number of ids, and whether it decodes to itself."""
        spelled = [self.normalize(t) for t in texts]
        words = [WORD.findall(s) if self.whole_words else [s] * bool(s) for s in spelled]
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn(list(set(chain.from_iterable(words)).difference(self.known)))
        ends = np.cumsum([0, *map(len, words)])
        word = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(ends[-1]))
        sizes = self.sizes[word]
        last = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(last[-1]) + np.repeat(self.starts[word] - last[:-1], sizes)]
        bounds = last[ends]
        changed = np.diff(np.concatenate([[0], np.cumsum(~self.exact[word])])[ends])
        same = [self.decode(ids[a:b].tolist()) == text if n else self._bare(s.replace(MARK, " ")) == text
                for text, s, a, b, n in zip(texts, spelled, bounds[:-1], bounds[1:], changed, strict=True)]
        return ids, np.diff(bounds), same

    def _forget(self) -> None:
        """Start the memory of words afresh: their places, and by place their ids and whether these spell the word."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes, self.exact = np.zeros(0, np.int32), *np.zeros((2, 0), np.int64), np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        self._learn_joined([w for w in words if self.whole_words and w[0] == MARK != w[-1]])
        self._learn_each([w for w in words if w not in self.known])

    def _learn_joined(self, words: list[str]) -> None:
        """Learn words that start with the marker from longer strings, as no piece spans their starts.

        Learns none of them if any doesn't decode to itself or the reference library differs.
        """
        lines = ["".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        if self._checkable() and self.reference.encode([s[1:] for s in lines], num_threads=1) != found:
            return
        plain = [w.replace(MARK, " ").encode() for w in words]
        if b"".join(map(self.bytes_of.__getitem__, chain.from_iterable(found))) != b"".join(plain):
            return
        ends, reached = np.cumsum([len(w) for w in plain]), np.cumsum(self.widths[ids])
        last = np.searchsorted(reached, ends)
        if (reached[last] == ends).all():
            self._remember(words, ids, np.diff(last, prepend=-1), np.ones(len(words), bool))

    def _learn_each(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        if self._checkable():
            expected = self.reference.encode([w.removeprefix(MARK) for w in words], num_threads=1)
            for i, (word, own, ref) in enumerate(zip(words, found, expected, strict=True)):
                if own != ref and len(word) > 1 and word.startswith(MARK):
                    self.differing += 1
                    found[i] = ref
        exact = [b"".join(map(self.bytes_of.__getitem__, ids)) == w.replace(MARK, " ").encode() for w, ids in zip(words, found, strict=True)]
        self._remember(words, np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64), np.array(exact, bool))

    def _checkable(self) -> bool:
        """Whether the reference library encodes spelled words as they are, but for the marker it puts first."""
        return self.dummy_prefix and not self.charsmap and not self.squeeze

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes, self.exact = np.concatenate([self.sizes, sizes]), np.concatenate([self.exact, exact])
        self.ids = np.concatenate([self.ids, ids])

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell; broken UTF-8 becomes U+FFFD."""
        return self._bare(b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace"))

    def _bare(self, text: str) -> str:
        return text.removeprefix(" ") if self.dummy_prefix else text


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about ``RUN_BYTES`` of text in the second column, which bounds memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // RUN_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens long, token_ids array<int>, round_trip boolean)`` per row.

    ``round_trip`` says whether decoding the ids gives the text back exactly; a model that
    changes characters or white space, or has no byte fallback, may give false. Null texts
    have null ids and a null ``round_trip``; empty texts have no ids. The model file is
    sent to the workers, so only the driver needs to see ``model_path``.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for batch in chain.from_iterable(map(_runs, batches)):
            texts = batch.column(1).to_pylist()
            ids, sizes, same = model.encode([t or "" for t in texts])
            missing = pa.array([t is None for t in texts])
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(ids), mask=missing),
                                              pa.array(same, mask=missing.to_numpy(zero_copy_only=False))],
                                             names=[id_col, "n_tokens", "token_ids", "round_trip"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, token_ids array<int>, round_trip boolean")


def decode_documents(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``(id_col, text)``: the text of each row's piece ids; null ids give null."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.pandas_udf("string")
    def text(ids):
        model = load_model(SparkFiles.get(name))
        return ids.map(lambda x: None if x is None else model.decode(x))

    return encoded.select(id_col, text(F.col(ids_col)).alias("text"))


def default_model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(input_table(spark, data_dir, "documents", "doc_id", "text"), default_model_path())
