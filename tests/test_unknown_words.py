"""Han words that the dictionary lacks, against all ways to place the characters of short stretches."""

import itertools
import random

import pytest
from embag.operators import segment as seg

MOVES = {"^B": -0.3, "^S": -1.4, "BE": -0.5, "BM": -1.0, "MM": -1.3, "ME": -0.3, "EB": -0.6, "ES": -0.8, "SB": -0.8, "SS": -0.6}


def best_by_trial(model, moves, stretch):
    """The highest log-probability over all rows of places that end a word."""
    best = {}
    for places in itertools.product(seg.PLACES, repeat=len(stretch)):
        steps = ["^" + places[0], *map("".join, itertools.pairwise(places))]
        if places[-1] in "ES" and all(s in moves for s in steps):
            score = sum(moves[s] for s in steps)
            score += sum(model.chars.get(c, (0.0,) * 4)[seg.PLACES.index(p)] for c, p in zip(stretch, places, strict=True))
            best["".join(places)] = score
    return best


def test_places_are_the_most_probable_ones():
    rng = random.Random(1)
    chars = {c: tuple(rng.choice([None, -rng.random() * 9]) for _ in range(4)) for c in "一丁七万"}
    model = seg.PlaceModel(chars, MOVES)
    # The last character is unknown to the table.
    for size in range(1, 6):
        for stretch in map("".join, itertools.product("一丁七万丈", repeat=size)):
            scores = best_by_trial(model, MOVES, stretch)
            assert scores[model.places(stretch)] == pytest.approx(max(scores.values())), stretch
            assert "".join(model.cut(stretch)) == stretch


def test_only_stretches_without_dictionary_words_are_cut_again():
    places = seg.PlaceModel({c: (-1.0, None, -1.0, None) for c in "山水火"} | {"木": (None, None, None, -1.0)}, MOVES)
    freqs = {"今天": 50, "山": 90, "水": 90}
    assert seg.UnigramCutter(freqs).cut("今天山水木") == ["今天", "山", "水", "木"]
    assert seg.UnigramCutter(freqs, places).cut("今天山水木") == ["今天", "山水", "木"]
    # A listed word that the dictionary itself prefers to cut stays cut.
    assert seg.UnigramCutter(freqs | {"山水": 1}, places).cut("山水") == ["山", "水"]
    assert seg.UnigramCutter(freqs, places).cut("山") == ["山"]


GOOD = '{"param": {"input_sentence": "a"}}'
