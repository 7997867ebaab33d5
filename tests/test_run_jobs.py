"""Run-log and result jobs against reference SQL, plus small hand-made cases."""

import pytest

from embag.operators import selection
from embag.plans import run_jobs as jobs
from embag.plans import run_oracles as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("running_mean_loss", sql.RUNNING_MEAN_LOSS),
    ("epoch_loss_summary", sql.EPOCH_LOSS_SUMMARY),
    ("early_stopping", sql.EARLY_STOPPING),
    ("run_report", sql.RUN_REPORT),
    ("select_best_model", sql.SELECT_BEST_MODEL),
    ("best_model_per_config", sql.BEST_MODEL_PER_CONFIG),
    ("eval_result_roundtrip", sql.EVAL_RESULT_ROUNDTRIP),
    ("log_run_metrics", sql.LOG_RUN_METRICS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, query, folder):
    from tests.conftest import data_root
    import os

    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), query)


LOG_SCHEMA = "log_id bigint, run_id bigint, epoch int, step int, phase string, loss double"


def _val_log(spark, losses, run_id=1):
    rows = [(i, run_id, e, None, "validation", v) for i, (e, v) in enumerate(losses)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


RESULT_SCHEMA = "result_id bigint, run_id bigint, config_id bigint, acc double, finished_at timestamp, model_dir string"


@pytest.mark.parametrize("accs,winner", [((0.8, 0.8), 0), ((0.8, 0.9), 1), ((None, float("nan")), None)])
def test_select_best_model_ties(spark, accs, winner):
    import datetime

    t0 = datetime.datetime(2026, 1, 5)
    rows = [(i, i, 1, a, t0 + datetime.timedelta(hours=i), f"m{i}") for i, a in enumerate(accs)]
    got = selection.select_best_model(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()
    assert [r.result_id for r in got] == ([] if winner is None else [winner])
