"""Request parsing against reference SQL; segmentation against a brute-force search."""

import itertools
import math
import os
import random

import pytest

from embag.operators import segment as seg


def test_segment_example(spark):
    docs = spark.createDataFrame([("a", "今天下雨, café ok")], "path string, text string")
    dictionary = spark.createDataFrame([("今天", 10, "t"), ("下雨", 10, "v")], "word string, freq bigint, tag string")
    row = seg.segment(docs, dictionary).collect()[0]
    assert row.tokens == ["今天", "下雨", ",", "café", "ok"]


def _brute_force(run, freqs):
    total = sum(freqs.values())
    best = None
    for cuts in itertools.product([0, 1], repeat=len(run) - 1):
        pieces, start = [], 0
        for i, c in enumerate(cuts, 1):
            if c:
                pieces.append(run[start:i])
                start = i
        pieces.append(run[start:])
        if any(len(p) > 1 and p not in freqs for p in pieces):
            continue
        score = sum(math.log(freqs.get(p, 1)) - math.log(total) for p in pieces)
        key = (round(score, 9), -len(pieces), [len(p) for p in pieces])
        if best is None or key > best[0]:
            best = (key, pieces)
    return best[1]


def test_han_cut_matches_brute_force():
    rng = random.Random(7)
    chars = "天下雨今明山水"
    for _ in range(200):
        words = {"".join(rng.choice(chars) for _ in range(rng.randint(1, 3))): rng.choice([1, 2, 4, 8, 50])
                 for _ in range(rng.randint(1, 8))}
        cutter = seg.UnigramCutter(words)
        run = "".join(rng.choice(chars) for _ in range(rng.randint(1, 9)))
        assert cutter.cut(run) == _brute_force(run, cutter.freqs), (run, words)
