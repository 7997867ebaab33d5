"""Fingerprints against passages compared as sets in Python. All texts are made up."""

import hashlib
import random
import re

import pytest

from embag.llm.fingerprints import compare_versions

PASSAGE_ENDS = r"(?<=[^\w\s])\s+|\n+"


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "One. Two. Three. Four.", "One. Two. Three. Four.", "é😀. ü", "no end"]
    return texts + [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}." for _ in range(n)) for n in (3, 40, 200, 3000)]


def test_matches_python(spark):
    texts = made_up_texts()
    rows = [(i * 7, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string, place int").repartition(3)
    found = {r.doc_id: r for r in compare_versions(docs).collect()}
    parts = lambda t: {p for p in re.split(PASSAGE_ENDS, t) if p}
    alike = lambda a, b: 1 - len(parts(a) ^ parts(b)) / (len(parts(a)) + len(parts(b))) if parts(a) or parts(b) else 1
    plain = [t or "" for t in texts]
    for i, (text, after) in enumerate(zip(plain, [*plain[1:], plain[0]], strict=True)):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        row = found[i * 7]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(alike(text, edited)) and row.near_next == pytest.approx(alike(text, after))
    assert found[14].fingerprint == found[21].fingerprint != found[28].fingerprint


def test_odd_rows(spark):
    rows = [(None, "A. b."), (None, "C. d."), (1, "E. f."), (1, "E. f."), (1, "G. h.")]
    assert compare_versions(spark.createDataFrame(rows, "doc_id long, text string")).count() == 5
    assert compare_versions(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0
