"""Reruns and changed input: nothing old is returned, overwritten or logged twice."""

import os

from embag.plans import corpus_jobs, model_jobs
from embag.session import job_dir, stable_key
from embag.sources.records import read_metrics
from embag.sources.tables import table_path


def line_table(spark, folder, n):
    rows = [(i, "data.txt", i, f"word{i} text\tlabel{i % 2}") for i in range(n)]
    frame = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    frame.selectExpr("*", "cast(null as timestamp) loaded_at").coalesce(1).write.mode("overwrite").parquet(f"{folder}/corpus_lines.parquet")


def test_replaced_table_gives_new_results_and_old_ones_stay_readable(spark, tmp_path):
    line_table(spark, tmp_path, 4)
    before = corpus_jobs.tokenize_text(spark, str(tmp_path))
    corpus_jobs.ingest_labeled_corpus(spark, str(tmp_path))
    assert before.count() == 4
    line_table(spark, tmp_path, 9)
    assert corpus_jobs.tokenize_text(spark, str(tmp_path)).count() == 9
    assert before.count() == 4


def test_second_evaluation_logs_no_metric_again(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _ in range(2):
        model_jobs.evaluate_model_job(spark, data_dir).collect()
    out = job_dir(spark, "evaluate_model_job", stable_key(table_path(data_dir, "corpus_lines")))
    assert read_metrics(spark, f"{out}/metrics").count() == 5


def test_scores_are_reported(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scores = model_jobs.union_scores(spark, data_dir)
    report = model_jobs.report_scores(scores, job_dir(spark, "report_test")).first()
    assert report.n_rows == scores.count() and len(report.preview) == 5
    assert report.n_rows == model_jobs.score_documents_job(spark, data_dir).count()
