"""Hashed n-gram ids and fixed-length id arrays.

The n-gram features hash the ids *before* each position: the "bigram" id at position i
depends on w[i-1] only and the "trigram" id on w[i-2] and w[i-1]; the current word is
not used. Positions before the start read as 0. The arithmetic is exact: constants are
reduced modulo the bucket count first, so every product fits in a signed 64-bit long
for ids below 2^31 and bucket counts below 2^31.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multipliers of the n-gram hash: the previous word's id is multiplied by BIGRAM_PRIME;
# the id two back by BIGRAM_PRIME * TRIGRAM_PRIME.
BIGRAM_PRIME = 10600202
TRIGRAM_PRIME = 13800202


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _prev(ids: Column, i: Column, k: int) -> Column:
    # get() returns null outside the array, which covers positions before 0.
    return F.coalesce(F.get(ids, i - k), F.lit(0).cast("bigint"))


def bigram_hash(ids, ngram_size: int = 200000) -> Column:
    """Element i is ``(w[i-1] * 10600202) mod ngram_size``."""
    ids = _col(ids)
    a = BIGRAM_PRIME % ngram_size
    return F.transform(ids, lambda _x, i: F.pmod(_prev(ids, i, 1) * F.lit(a), F.lit(ngram_size)).cast("bigint"))


def trigram_hash(ids, ngram_size: int = 200000) -> Column:
    """Element i is ``(w[i-2] * 10600202 * 13800202 + w[i-1] * 10600202) mod ngram_size``."""
    ids = _col(ids)
    a = BIGRAM_PRIME % ngram_size
    b = (BIGRAM_PRIME * TRIGRAM_PRIME) % ngram_size
    n = F.lit(ngram_size)
    return F.transform(
        ids,
        lambda _x, i: F.pmod(
            F.pmod(_prev(ids, i, 2) * F.lit(b), n) + F.pmod(_prev(ids, i, 1) * F.lit(a), n), n
        ).cast("bigint"),
    )


def pad_truncate(ids, max_len: int = 32, pad_id: int = 0) -> Column:
    """The first ``max_len`` ids, right-padded with ``pad_id`` to exactly ``max_len``."""
    ids = _col(ids)
    pad = F.array_repeat(F.lit(pad_id).cast("bigint"), max_len)
    return F.slice(F.concat(ids.cast("array<bigint>"), pad), 1, max_len)


def numpy_ngram_ids(word_ids, ngram_size: int):
    """The same hashes on a 2-D int64 array ``[rows, max_len]`` (used inside Arrow batches)."""
    import numpy as np

    w = np.asarray(word_ids, dtype=np.int64)
    prev1 = np.zeros_like(w)
    prev2 = np.zeros_like(w)
    prev1[:, 1:] = w[:, :-1]
    prev2[:, 2:] = w[:, :-2]
    a = BIGRAM_PRIME % ngram_size
    b = (BIGRAM_PRIME * TRIGRAM_PRIME) % ngram_size
    bigram = (prev1 * a) % ngram_size
    trigram = ((prev2 * b) % ngram_size + (prev1 * a) % ngram_size) % ngram_size
    return bigram, trigram
