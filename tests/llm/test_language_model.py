"""Scores of made-up texts against a plain version that predicts one bit after the other."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from embag.llm import language_model as lm

SCHEMA = "doc_id long, text string, learn boolean"


def split(text):
    return (text or "").lower().encode().split()


def plain_model(texts):
    """Counts of both bits per context and position in the byte, hashed as the model does, one by one."""
    seen = np.zeros((2, lm.SLOTS), np.float32)
    for text in texts:
        for slots, bit in plain_slots(text):
            for slot in slots:
                seen[bit, slot] += 1
    return seen


def plain_slots(text):
    spelled, word = b"\n" * 5 + b" ".join(split(text)) + b"\n", (1 << 64) - 1
    for i in range(5, len(spelled)):
        for bit in range(8):
            slots, node = [], (spelled[i] | 256) >> (8 - bit)
            for order in range(1, 6):
                context = int.from_bytes(spelled[i - order:i], "big") * int(lm.MIX) & word
                mixed = ((context ^ context >> 29) + node * int(lm.SPREAD)) * int(lm.MIX) & word
                slots.append((mixed >> 64 - lm.TABLE_BITS[order - 1]) + lm.STARTS[order - 1])
            yield slots, spelled[i] >> 7 - bit & 1


def plain_bits(model, text):
    total = 0.0
    for slots, bit in plain_slots(text):
        often = [int(model.often[s]) for s in slots]
        longest = max((i for i in range(5) if often[i]), default=4)
        gate = 8 * longest + often[longest]
        logit = min(12, max(-12, sum(float(model.odds[s]) * float(w) for s, w in zip(slots, model.weights[gate], strict=True))))
        logit += float(model.refined[gate, min(32, max(0, round(logit * 2) + 16))])
        total += math.log2(1 + math.exp(-logit if bit else logit))
    return total


def made_up(rng, n):
    return [" ".join(rng.choice(["red", "green", "apple", "Pear", "plum", "über"]) for _ in range(rng.randrange(1, 12))) for _ in range(n)]


def test_counts_and_scores_equal_the_plain_version(spark):
    texts = [*made_up(random.Random(1), 30), "", None, " \t", "A  b\n"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(lm.MERGED + 3)
    counts = lm.bit_counts(table)
    assert np.array_equal(counts, plain_model(texts))
    model = lm.fit_mixer(counts, lm.windows([split(t) for t in texts])[0])
    asked = ["red apple", "", "zebra", "über plum", "red apple"]
    assert model.text_bits([split(t) for t in asked]) == pytest.approx([plain_bits(model, t) for t in asked], rel=1e-4)


def test_next_bytes_sum_to_one():
    window = lm.windows([split(t) for t in made_up(random.Random(2), 40)])[0]
    seen = plain_model(made_up(random.Random(2), 40))
    model = lm.fit_mixer(seen, window)
    for before in (b"red a", b"\n\n\n\n\n", b"qqqqq"):
        following = np.uint64(int.from_bytes(before, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert (2.0 ** -model.bits(following)).sum() == pytest.approx(1, rel=1e-4)


def test_base_and_held_out_scores(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, t, i % 4 > 0) for i, t in enumerate(made_up(rng, 200))]
    rows += [(900, None, False), (901, "", True), (902, "unseen words", False), (None, "red", False), (902, "unseen words", False)]
    learned = Counter(t for _, text, learn in rows if learn for t in [*split(text), "end"])
    size = sum(learned.values()) + len(learned) + 1
    docs = spark.createDataFrame(rows, SCHEMA)
    # With few frequent tokens, most are joined.
    for frequent in (lm.FREQUENT_TOKENS, 2):
        monkeypatch.setattr(lm, "FREQUENT_TOKENS", frequent)
        found = lm.score_texts(docs).collect()
        assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(r[0]) for r in rows)
        texts = {i: text for i, text, _ in rows}
        for r in found:
            tokens = [*split(texts[r.doc_id]), "end"]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in learned for t in tokens), sum(learned.values()))
            assert r.base_score == pytest.approx(sum(math.log10((learned[t] + 1) / size) for t in tokens))
            assert r.bits_per_byte == pytest.approx(-r.score / math.log10(2) / len(b" ".join(split(texts[r.doc_id])) + b"\n"))
        scores = {r.doc_id: r.bits_per_byte for r in found}
        assert scores[902] > 2 * max(scores[i] for i in range(0, 200, 4))
    assert lm.score_texts(docs.limit(0)).count() == 0


def test_every_text_shapes_the_mixer(spark, monkeypatch):
    """Far more texts than any draw would take, learned over several tables and merges."""
    texts = made_up(random.Random(4), 1500)
    monkeypatch.setattr(lm, "HELD_WINDOWS", 1000)
    monkeypatch.setattr(lm, "MERGED", 2)
    found = lm.learn_model(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    whole = lm.fit_mixer(plain_model(texts), lm.windows([split(t) for t in texts])[0])
    assert np.array_equal(found.odds, whole.odds)
    assert found.weights == pytest.approx(whole.weights, abs=2e-4)
    assert found.refined == pytest.approx(whole.refined, abs=2e-4)
