"""Retraining on newer lines and finding wrong labels, with small models and made-up rows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from embag.operators.ranks import range_order_rank
WORDS = {"food": ["soup", "bread", "salt"], "sport": ["ball", "goal", "team"], "late": ["moon", "star", "comet"]}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Made-up lines: a third were loaded at one moment, some at an unknown one, and a label is new at the end."""
    rng, day, rows = random.Random(2), datetime.datetime(2026, 1, 5), []
    for i in range(600):
        label = rng.choice(["food", "sport"] if i < 480 else ["food", "sport", "late"])
        text = " ".join(rng.choice(WORDS[label]) for _ in range(6))
        # Every fortieth label is wrong.
        given = {"food": "sport", "sport": "food"}.get(label, label) if i % 40 == 7 else label
        rows.append((i, "f", i, f"{text}\t{given}", None if i < 20 else day if i < 220 else day + datetime.timedelta(minutes=i)))
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string, loaded_at timestamp")
    table.unionByName(table.where("line_id % 50 = 0")).write.parquet(f"{folder}/corpus_lines.parquet")
    return folder


def test_ranks_of_a_skewed_key(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, 5, 5, 5, rng.randrange(100)])) for i in range(1000)]
    table = spark.createDataFrame(rows, "id long, time int").repartition(7)
    found = range_order_rank(table, [F.col("time").asc_nulls_first(), F.col("id").asc()]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert [(r.id, r.time) for r in sorted(found, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in found) == list(range(1000))
    assert range_order_rank(table.limit(0), [F.col("id").asc()]).count() == 0
