"""Word segmentation of raw documents, including Han text written without spaces.

Tokens are cut JVM-side by one regular expression: a run of Han characters
(U+4E00-U+9FFF), a run of other letters, combining marks and digits, or any other single
non-whitespace character; whitespace separates tokens and is dropped. Han runs are then
cut into dictionary words by the unigram model: among all cuts of a run into pieces
(dictionary words with a frequency, or single characters counted with frequency 1),
choose the one with the highest sum of log(freq / total); ties go to fewer pieces, then
to a longer first piece. That dynamic program is the only Python step; it runs in Arrow
batches with the dictionary broadcast once per worker.

A dictionary never holds every name and new word; it cuts those into single characters.
With a :class:`PlaceModel` such stretches are cut again by a hidden Markov model: each
character has a place in its word (first, middle, last, or a word by itself), and the
Viterbi algorithm finds the most probable row of places.
"""

from __future__ import annotations

import math
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embag.functions.text import PY_WHITESPACE

HAN_FIRST, HAN_LAST = "一", "鿿"
_HAN = r"\x{4E00}-\x{9FFF}"
_WS = "".join(f"\\x{{{ord(c):04X}}}" for c in PY_WHITESPACE)
# Han run | run of letters, marks and digits outside the Han block | one other character.
TOKEN_PATTERN = f"[{_HAN}]+|[\\p{{L}}\\p{{M}}\\p{{Nd}}&&[^{_HAN}]]+|[^\\p{{L}}\\p{{M}}\\p{{Nd}}{_WS}]"

# Largest dictionary (entries) broadcast for segmentation.
MAX_DICTIONARY_WORDS = 5_000_000


def raw_tokens(text) -> Column:
    """Tokens before Han runs are cut."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


# Scores closer than this are equal, so summation order never decides a tie.
_SCORE_EPS = 1e-9


def _better(a: tuple[float, int, int], b: tuple[float, int, int]) -> bool:
    """Higher score wins; equal scores go to fewer pieces, then a longer first piece."""
    if abs(a[0] - b[0]) > _SCORE_EPS:
        return a[0] > b[0]
    return a[1:] > b[1:]


# Places of a character in its word; words end with the last two.
FIRST, MIDDLE, LAST, SINGLE = "BMES"
PLACES = FIRST + MIDDLE + LAST + SINGLE
BEGIN = "^"
# Log-probability of what was never seen: too low to be chosen where anything else is possible.
NEVER = -1e9


class PlaceModel:
    """Cuts unknown words out of a stretch of Han characters by the places of the characters.

    ``chars`` gives each character's log-probability at the places ``PLACES``, None where it
    was never seen; a character that it lacks is equally likely everywhere. ``moves`` gives
    the log-probability of two places in a row, or of ``^`` and the first place.
    """

    def __init__(self, chars: dict[str, tuple[float | None, ...]], moves: dict[str, float]):
        self.chars = {c: tuple(NEVER if p is None else p for p in logps) for c, logps in chars.items()}
        self.begin = [moves.get(BEGIN + place, NEVER) for place in PLACES]
        self.before = [[(i, moves[a + b]) for i, a in enumerate(PLACES) if a + b in moves] for b in PLACES]

    def places(self, stretch: str) -> str:
        """The most probable places of the characters; of equally probable rows, the one that is
        last in the order of ``PLACES`` from its end on."""
        unknown = (0.0,) * len(PLACES)
        score = [b + e for b, e in zip(self.begin, self.chars.get(stretch[0], unknown), strict=True)]
        came_from = []
        for char in stretch[1:]:
            best = [max(((score[i] + move, i) for i, move in before), default=(2 * NEVER, 0)) for before in self.before]
            score = [b + e for (b, _), e in zip(best, self.chars.get(char, unknown), strict=True)]
            came_from.append([i for _, i in best])
        at = max((PLACES.index(LAST), PLACES.index(SINGLE)), key=lambda i: (score[i], i))
        found = [at]
        for before in reversed(came_from):
            at = before[at]
            found.append(at)
        return "".join(PLACES[i] for i in reversed(found))

    def cut(self, stretch: str) -> list[str]:
        words, start = [], 0
        for end, place in enumerate(self.places(stretch), 1):
            if place in (LAST, SINGLE):
                words.append(stretch[start:end])
                start = end
        return words + [stretch[start:]] * (start < len(stretch))


class UnigramCutter:
    """Cuts Han runs by the highest-probability split under a unigram dictionary.

    With ``places``, two or more characters in a row that the dictionary leaves by
    themselves are cut again, unless they are one of its words."""

    def __init__(self, freqs: dict[str, int], places: PlaceModel | None = None):
        self.places = places
        self.freqs = {w: f for w, f in freqs.items() if f is not None and f > 0}
        total = sum(self.freqs.values())
        self.log_total = math.log(total) if total > 0 else 0.0
        self.max_len = max((len(w) for w in self.freqs), default=1)
        self._cache: dict[str, list[str]] = {}

    def _logp(self, piece: str) -> float | None:
        f = self.freqs.get(piece)
        if f is None:
            if len(piece) != 1:
                return None
            f = 1
        return math.log(f) - self.log_total

    def cut(self, run: str) -> list[str]:
        hit = self._cache.get(run)
        if hit is not None:
            return hit
        n = len(run)
        # best[i] = (score, -pieces, first piece length) of the best cut of run[i:].
        best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (n + 1)
        for i in range(n - 1, -1, -1):
            choice = None
            for j in range(i + 1, min(n, i + self.max_len) + 1):
                lp = self._logp(run[i:j])
                if lp is None:
                    continue
                score, neg_pieces, _ = best[j]
                cand = (lp + score, neg_pieces - 1, j - i)
                if choice is None or _better(cand, choice):
                    choice = cand
            best[i] = choice
        pieces, i = [], 0
        while i < n:
            step = best[i][2]
            pieces.append(run[i:i + step])
            i += step
        if self.places is not None:
            pieces = self._recut(pieces)
        if len(self._cache) < 100_000:
            self._cache[run] = pieces
        return pieces

    def _recut(self, pieces: list[str]) -> list[str]:
        out: list[str] = []
        for alone, group in groupby(pieces, key=lambda piece: len(piece) == 1):
            own = list(group)
            stretch = "".join(own)
            out += self.places.cut(stretch) if alone and len(own) > 1 and stretch not in self.freqs else own
        return out

    def expand(self, tokens) -> list[str]:
        out: list[str] = []
        for t in tokens:
            if t and HAN_FIRST <= t[0] <= HAN_LAST:
                out.extend(self.cut(t))
            else:
                out.append(t)
        return out


def dictionary_freqs(dictionary: DataFrame, limit: int = MAX_DICTIONARY_WORDS) -> dict[str, int]:
    """The ``word -> freq`` map of a segmentation dictionary, after checking its size."""
    usable = dictionary.where(F.col("freq").isNotNull() & (F.col("freq") > 0)).select("word", "freq")
    n = usable.count()
    if n > limit:
        raise ValueError(f"segmentation dictionary of {n} words exceeds the broadcast limit of {limit}")
    table = usable.toArrow()
    return dict(zip(table.column("word").to_pylist(), table.column("freq").to_pylist()))


def place_model(chars: DataFrame, moves: DataFrame) -> PlaceModel:
    """The model of the tables ``(char, first_logp, middle_logp, last_logp, single_logp)`` and
    ``(move, logp)``. Both are bounded: by the Han characters there are, and by the places."""
    rows = chars.select("char", "first_logp", "middle_logp", "last_logp", "single_logp").collect()
    return PlaceModel({r[0]: tuple(r)[1:] for r in rows}, {r[0]: r[1] for r in moves.select("move", "logp").collect()})


def han_cutter(spark, dictionary: DataFrame, places: PlaceModel | None = None):
    """A pandas UDF ``array<string> -> array<string>`` that cuts the Han runs of a token
    array, with the dictionary and the optional model of unknown words broadcast once."""
    bc = spark.sparkContext.broadcast((dictionary_freqs(dictionary), places))
    state: dict = {}

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def cut_han(tokens: pd.Series) -> pd.Series:
        cutter = state.get("cutter")
        if cutter is None:
            cutter = state["cutter"] = UnigramCutter(*bc.value)
        return tokens.map(lambda ts: None if ts is None else cutter.expand(ts))

    return cut_han


def segment(df: DataFrame, dictionary: DataFrame, text_col: str = "text", out_col: str = "tokens",
            places: PlaceModel | None = None) -> DataFrame:
    """Add ``out_col``: the words of ``text_col`` in text order. ``places`` finds Han words that
    the dictionary lacks."""
    cut = han_cutter(df.sparkSession, dictionary, places)
    toks = raw_tokens(text_col)
    has_han = F.exists(toks, lambda t: t.rlike(f"^[{_HAN}]"))
    # Rows without Han text send a null through the Arrow stage and keep their tokens.
    return df.withColumn(out_col, F.coalesce(cut(F.when(has_han, toks)), toks))
