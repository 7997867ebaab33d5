"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A letter sequence is bound into one
vector by rotating each letter's vector by its place and multiplying them. The sum over a
text's sequences is its profile; the sum over a language's texts is the language's
prototype. A text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.llm.inputs import fold, input_table

DIMENSIONS = 1024
LETTERS = 3
# Texts learned from per language, drawn by a hash of their id.
TRAINING_TEXTS = 3000
UNKNOWN = "und"
FOLDS = 5
# Sequences summed at once, which bounds a task's memory for very long texts.
CHUNK = 4096


class Letters:
    """Random vectors of letters, made when a letter is first seen. Whatever is not a
    letter is a gap, and gaps in a row count once."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.number = np.full(0x110000, -1, np.int32)
        self.vectors = self._vector(0)[None]
        self.number[[ord(" "), ord("\n"), ord("."), ord(",")]] = 0

    def _vector(self, code: int) -> np.ndarray:
        return np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8) * 2 - 1

    def numbers(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        found = self.number[codes]
        if (found < 0).any():
            fresh = np.unique(codes[found < 0])
            letters = [int(c) for c in fresh if chr(c).isalpha()]
            self.number[fresh] = 0
            self.number[letters] = np.arange(len(letters)) + len(self.vectors)
            self.vectors = np.concatenate([self.vectors, *(self._vector(c)[None] for c in letters)])
            found = self.number[codes]
        found = np.concatenate([[0], found, [0]])
        return found[(found > 0) | (np.roll(found, 1) > 0)]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The text's vector; None without a letter."""
        numbers = self.numbers(text or "").astype(np.int64)
        if not numbers.any():
            return None
        places = np.concatenate([[0], numbers, [0]])
        sequences = sum(places[i:len(places) - LETTERS + 1 + i] << 20 * i for i in range(LETTERS))
        distinct, times = np.unique(sequences, return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        for start in range(0, len(distinct), CHUNK):
            part = distinct[start:start + CHUNK]
            bound = np.ones((1, 1), np.int8)
            for i in range(LETTERS):
                bound = bound * np.roll(self.vectors, i, axis=1)[part >> 20 * i & 0xFFFFF]
            total += times[start:start + CHUNK].astype(np.float32) @ bound.astype(np.float32)
        return total


def learn_prototypes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     texts: int = TRAINING_TEXTS, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector per language of ``docs``; rows without language or letters don't count.

    About ``texts`` texts of each language are drawn by a hash of their id, so a larger
    corpus doesn't lengthen the training and a rare language keeps all its texts.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n)))) if sizes else F.lit(None)
    drawn = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < F.element_at(share, F.col(lang_col)) * (1 << 30)) if sizes else labelled

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = Letters(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                if (own := letters.profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + own.astype(np.float64) / np.linalg.norm(own)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": total})

    sums = drawn.select(lang_col, text_col).mapInPandas(add, "lang string, place int, value double")
    found: dict[str, np.ndarray] = {}
    for lang, place, value in sums.groupBy("lang", "place").agg(F.sum("value")).collect():
        found.setdefault(lang, np.zeros(dimensions))[place] = value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items())}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` plus ``language struct<lang string, score double>``.

    The score is the cosine with the chosen prototype, 0 if negative. Null texts and texts
    without a letter are ``und`` with score 0, as is all text when no language was learned.
    Ties go to the language that sorts first.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]).astype(np.float32) if names else np.zeros((0, DIMENSIONS), np.float32)

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = Letters(matrix.shape[1])
        for texts in batches:
            found = []
            for text in texts:
                own = letters.profile(text) if names else None
                if own is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    near = matrix @ (own / np.linalg.norm(own))
                    best = int(near.argmax())
                    found.append((names[best], min(1.0, max(0.0, float(near[best])))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return docs.withColumn("language", judge(F.col(text_col)))


def drop_unknown_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                          least_score: float = 0.05) -> DataFrame:
    """``docs`` without texts that have no letter or resemble no language of the corpus."""
    # The row is packed away, as its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    judged = with_language(rows, learn_prototypes(docs, id_col, text_col, lang_col))
    known = (F.col("language.lang") != UNKNOWN) & (F.col("language.score") >= least_score)
    return judged.where(known).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. The prototypes come from the folds above 0
    alone, so the rows marked ``held_out`` show the accuracy on unseen texts."""
    docs = input_table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", fold("doc_id", FOLDS) == 0)
    judged = with_language(docs, learn_prototypes(docs.where(~F.col("held_out"))))
    return judged.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
