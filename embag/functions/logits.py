"""Expressions over logit arrays: predicted class and per-row cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(logits) -> Column:
    """0-based index of the largest logit; among equal largest logits the lowest index."""
    logits = _col(logits)
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("bigint")


def two_largest(logits) -> Column:
    """The two largest logits, ``array<struct<value, place>>``; of equal ones the lower place comes first."""
    falling = F.array_sort(F.transform(_col(logits), lambda x, i: F.struct((-x).alias("less"), i.alias("place"))))
    return F.transform(F.slice(falling, 1, 2), lambda s: F.struct((-s["less"]).alias("value"), s["place"].cast("bigint").alias("place")))


def logsumexp(logits) -> Column:
    """log(sum(exp(l))) computed with the maximum subtracted first, so it cannot overflow."""
    logits = _col(logits)
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m)))


def cross_entropy(logits, label_id) -> Column:
    """Per-row cross-entropy ``logsumexp(logits) - logits[label]``."""
    logits = _col(logits)
    return logsumexp(logits) - F.get(logits, _col(label_id).cast("int"))
