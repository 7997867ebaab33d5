"""Nearest vectors of made-up tables against plain integer arithmetic."""

import math
import random

import numpy as np
import pyarrow as pa

from embag.llm import exact_search


def brute(rows, asked, k):
    def whole(v):
        return None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(1024 * x) for x in v]

    vectors = [(i, whole(v)) for i, v in rows if i is not None]
    found = set()
    for query in asked:
        own = next(v for i, v in vectors if i == query)
        if own is not None:
            scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, v in vectors if v is not None and i != query)
            found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def search(spark, rows, asked, k, parts=5):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, rank int, id string").repartition(parts)
    return {tuple(r) for r in exact_search.search(table, table.where(table.vec_id.isin(asked)), k).collect()}


def test_results_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "QUERIES", 8)
    rng = random.Random(6)
    # Coarse components make many ties.
    rows = [(i, [rng.randrange(-4, 5) / 8 for _ in range(9)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [math.nan] * 9), (303, [math.inf] * 9), (304, []), (305, [0.5]), (None, [9.0] * 9), (7000, rows[0][1])]
    asked = [0, 1, 2, 3, 300, 301, 304, 305, 7000]
    for k in (1, 10):
        assert search(spark, rows, asked, k) == brute(rows, asked, k)


def test_few_vectors_large_ones_and_none(spark):
    rows = [(1, [1.0, 2.0]), (2, [-1.0, 0.25]), (3, [2.0**40, 2.0**39])]
    assert search(spark, rows, [1, 3], 10) == brute(rows, [1, 3], 10)
    assert search(spark, [(1, [3e38]), (2, [3e38])], [1], 10) == {(1, 1, 2, 2**63 - 1)}
    assert search(spark, rows[:0], [1], 10) == set()
    assert search(spark, rows, [], 10) == set()


def test_the_cutoff_is_safe_and_close():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-500, 500, (9000, 16)).astype(float)
    queries = exact_search.Queries(np.arange(300), vectors[:300])
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(9000)), pa.array((vectors / exact_search.SCALE).tolist())], names=["id", "vector"])
    scores = (vectors[:300] @ vectors.T).astype(int)
    scores[np.arange(300), np.arange(300)] = exact_search.NONE
    cutoff, true = exact_search.best_known(queries, [rows], 10)[:, -1], np.sort(scores, axis=1)[:, -10]
    assert (cutoff <= true).all()
    assert (scores >= cutoff[:, None]).sum(axis=1).max() < 200
