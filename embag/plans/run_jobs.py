"""Jobs over training logs and evaluation results: loss curves, early stopping, run
reports, metric logs, result records and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.operators import runs, selection
from embag.session import job_dir, stable_key
from embag.sources import records
from embag.sources.model_versions import ModelVersions
from embag.sources.tables import read_table, table_path


def loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loss_log")


def eval_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_results")


def running_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean of train losses within each run and epoch."""
    return runs.running_mean_loss(loss_log(spark, data_dir))


def epoch_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, mean train loss and validation loss per run and epoch."""
    return runs.epoch_loss_summary(loss_log(spark, data_dir))


def early_stopping(spark: SparkSession, data_dir: str, patience: int = runs.DEFAULT_PATIENCE) -> DataFrame:
    """Best validation epoch and patience-based stop of every run."""
    return runs.early_stopping(loss_log(spark, data_dir), patience)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluation result with its run's early-stopping state."""
    return runs.run_report(early_stopping(spark, data_dir), eval_results(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluated model with the highest test accuracy."""
    return selection.select_best_model(eval_results(spark, data_dir))


def best_model_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best evaluated model of every training configuration."""
    return selection.best_model_per_config(eval_results(spark, data_dir), read_table(spark, data_dir, "train_configs"))


def eval_result_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluation result stored as a result record and read back."""
    out = job_dir(spark, "eval_result_roundtrip", stable_key(table_path(data_dir, "eval_results")))
    res = eval_results(spark, data_dir).select("result_id", "run_id", "model_dir", "acc")
    records.write_result_record(res, out, partitions=None)
    return records.read_result_records(spark, out, "result_id bigint, run_id bigint, model_dir string, acc double")


def run_metric_rows(log: DataFrame, results: DataFrame) -> DataFrame:
    """Long metric rows ``(run_id, step, name, ordinal, value)`` of loss logs and results."""
    losses = log.dropDuplicates(["log_id"]).where(F.col("loss").isNotNull()).select(
        "run_id", F.col("phase").alias("step"), F.lit("CrossEntropyLoss").alias("name"),
        F.col("log_id").alias("ordinal"), F.col("loss").alias("value"),
    )
    evals = results.select(
        "run_id", F.lit("evaluation").alias("step"),
        F.explode(F.array(
            F.struct(F.lit("Accuracy").alias("name"), F.col("acc").alias("value")),
            F.struct(F.lit("CrossEntropyLoss").alias("name"), F.col("loss").alias("value")),
        )).alias("m"), F.col("result_id").alias("ordinal"),
    ).where(F.col("m.value").isNotNull()).select("run_id", "step", "m.name", "ordinal", "m.value")
    return losses.unionByName(evals)


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run metrics of the loss log and the results to one metric table."""
    out = job_dir(spark, "log_run_metrics", stable_key(table_path(data_dir, "loss_log"), table_path(data_dir, "eval_results")))
    rows = run_metric_rows(loss_log(spark, data_dir), eval_results(spark, data_dir))
    records.append_metrics(rows, f"{out}/metrics")
    return records.read_metrics(spark, f"{out}/metrics")


def promote_best_model(results: DataFrame, models_root: str, publish_dir: str) -> DataFrame:
    """Pick the best evaluated model, publish its whole bundle (weights, label file,
    vocabulary and its own feature parameters) to ``publish_dir``, record which result
    was promoted and log its accuracy. Returns the winner row; rerunning with the same
    input publishes the same bundle."""
    spark = results.sparkSession
    winner = selection.select_best_model(results).select("result_id", "run_id", "acc", "model_dir")
    row = winner.first()
    if row is None:
        return winner
    source = f"{models_root.rstrip('/')}/{row['model_dir'].strip('/')}"
    ModelVersions(spark, publish_dir).publish(source, str(row["result_id"]))
    winner.withColumn("source", F.lit(source)).write.mode("overwrite").json(f"{publish_dir}/promoted")
    records.log_metrics(winner.select("run_id", F.col("acc").alias("Accuracy"), "result_id"), "promotion",
                        f"{publish_dir}/metrics", ["Accuracy"], ordinal="result_id")
    return spark.read.json(f"{publish_dir}/promoted", schema="result_id bigint, run_id bigint, acc double, "
                                                              "model_dir string").select(
        "result_id", "run_id", "acc", "model_dir")


VERSION_SCHEMA = ("version bigint, result_id bigint, run_id bigint, acc double, model_dir string, published_at timestamp, "
                  "replaced_at timestamp")


def publish_improvements(results: DataFrame, models_root: str, publish_dir: str) -> DataFrame:
    """Publish the bundle of every result that beats the model serving at that time, oldest first.

    Returns one row per version with the time it was published and replaced. A rerun
    adds nothing, and new results continue the numbering. Of n results in random order about log n are published.
    """
    spark = results.sparkSession
    versions = ModelVersions(spark, publish_dir)
    at = F.unix_micros("finished_at").alias("at")
    for r in selection.improvements(results).select("result_id", "run_id", "acc", "model_dir", at).orderBy("at", "result_id").collect():
        serving = versions.serving()
        if serving is None or r["acc"] > serving["acc"]:
            versions.publish(f"{models_root.rstrip('/')}/{r['model_dir'].strip('/')}", str(r["result_id"]), **r.asDict())
    past = [p for p in versions.history() if not p.get("restored")]
    rows = [(p["version"], p["result_id"], p["run_id"], p["acc"], p["model_dir"], p["at"], later["at"] if later else None)
            for p, later in zip(past, [*past[1:], None], strict=False)]
    table = spark.createDataFrame(rows, VERSION_SCHEMA.replace("timestamp", "bigint"))
    return table.withColumns({c: F.timestamp_micros(c) for c in ("published_at", "replaced_at")})
