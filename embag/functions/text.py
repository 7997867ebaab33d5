"""String expressions for corpus lines and documents.

Stripping follows Python's ``str.strip()`` so that text prepared with this package
matches text prepared by plain Python tools: the character set below is derived from
``str.isspace`` rather than from Java's or the SQL engine's notion of whitespace.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python's str.isspace() accepts (tab, line feed, CR, the file/group/
# record/unit separators, NBSP, the Unicode space separators, line/paragraph separators).
PY_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

BOM = "﻿"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c) -> Column:
    """Remove one leading byte-order mark."""
    c = _col(c)
    return F.when(F.startswith(c, F.lit(BOM)), F.substring(c, 2, 2**31 - 1)).otherwise(c)


def strip_ws(c) -> Column:
    """Strip leading and trailing whitespace as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def rstrip_ws(c) -> Column:
    """Strip trailing whitespace as Python's ``str.rstrip()`` does."""
    return F.rtrim(_col(c), F.lit(PY_WHITESPACE))


def clean_line(c) -> Column:
    """One leading byte-order mark removed, then surrounding whitespace stripped."""
    return strip_ws(strip_bom(c))


def tokenize(c) -> Column:
    """Split at every single space (U+0020), keeping empty tokens.

    Two adjacent spaces give an empty token and a trailing space a trailing empty token,
    so joining the tokens with one space gives the text back.
    """
    return F.split(_col(c), " ", -1)


def has_tab(c) -> Column:
    return F.instr(_col(c), "\t") > 0


def field(c, index: int) -> Column:
    """The ``index``-th (0-based) tab-separated field, or null if there is none."""
    return F.get(F.split(_col(c), "\t", -1), index)


def file_name_of(path) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_name(path) -> Column:
    """Names starting with '_' or '.' are skipped by file readers."""
    name = file_name_of(path)
    return F.startswith(name, F.lit("_")) | F.startswith(name, F.lit("."))
