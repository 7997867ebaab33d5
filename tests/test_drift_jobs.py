"""Reports that watch a running classifier: unknown words, mistaken classes and late deliveries."""

import datetime as dt
import os

import duckdb
import pytest
from embag.plans import model_jobs


def test_confusion_matrix_agrees_with_accuracy(spark, sf_tiny):
    rows = model_jobs.confusion_matrix(spark, sf_tiny).collect()
    right = sum(r.n for r in rows if r.label_id == r.predicted_id) / sum(r.n for r in rows)
    assert right == pytest.approx(model_jobs.accuracy(spark, sf_tiny).first().acc)
    assert all((r.label == r.predicted) == (r.label_id == r.predicted_id) for r in rows)
