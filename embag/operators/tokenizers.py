"""Tokenizers that a model bundle carries: how the texts behind its vocabulary were split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from embag.functions.text import tokenize
from embag.operators import segment

SPACES, WORDS = "spaces", "words"


@dataclass
class TextTokenizer:
    """``spaces`` splits at every single space; ``words`` segments raw text with a dictionary
    ``(word, freq)`` and, where given, the tables of unknown Han words."""

    kind: str = SPACES
    dictionary: DataFrame | None = None
    chars: DataFrame | None = None
    moves: DataFrame | None = None

    def __post_init__(self):
        if self.kind not in (SPACES, WORDS) or (self.kind == WORDS) != (self.dictionary is not None):
            raise ValueError(f"a tokenizer is '{SPACES}', or '{WORDS}' with a dictionary")

    def split(self, texts: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
        """Add ``out_col``: the tokens of ``text_col``, in order."""
        if self.kind == SPACES:
            return texts.withColumn(out_col, tokenize(text_col))
        places = None if self.chars is None else segment.place_model(self.chars, self.moves)
        return segment.segment(texts, self.dictionary, text_col, out_col, places)

    def tables(self) -> dict[str, DataFrame]:
        """What must be stored beside the kind."""
        return {name: table for name in ("dictionary", "chars", "moves") if (table := getattr(self, name)) is not None}
