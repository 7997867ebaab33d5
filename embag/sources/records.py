"""Small append-style records: evaluation results, run metrics and score files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESULT_SCHEMA = "acc double"
METRIC_COLUMNS = ["run_id", "step", "name", "ordinal", "value"]


def write_result_record(result: DataFrame, folder: str, partitions: int | None = 1) -> str:
    """Write evaluation results (at least ``acc``) as JSON records under ``folder``, one
    line per model; a null accuracy is written as null. ``partitions=None`` keeps the
    input's partitioning, for many results at once."""
    out = result.coalesce(partitions) if partitions else result
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
    return folder


def read_result_records(spark: SparkSession, folders: Sequence[str] | str, schema: str = RESULT_SCHEMA) -> DataFrame:
    """Read result records of many runs at once, with an explicit schema."""
    paths = [folders] if isinstance(folders, str) else list(folders)
    return spark.read.schema(schema).json(paths)


def log_metrics(df: DataFrame, step: str, folder: str, names: Sequence[str], ordinal: str | None = None) -> str:
    """Append ``(run_id, step, name, ordinal, value)`` rows, one per named column of ``df``.
    Metrics that the table already has are not logged again."""
    long = df.unpivot(
        ["run_id"] + ([ordinal] if ordinal else []), list(names), "name", "value"
    ).select(
        "run_id", F.lit(step).alias("step"), "name",
        (F.col(ordinal) if ordinal else F.lit(0)).cast("bigint").alias("ordinal"), F.col("value").cast("double")
    )
    return append_metrics(long, folder, ["run_id", *METRIC_KEY])


def read_existing(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``folder``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return None


METRIC_SCHEMA = "run_id bigint, step string, name string, ordinal bigint, value double"
METRIC_KEY = ["step", "name", "ordinal"]


def append_metrics(rows: DataFrame, folder: str, key: Sequence[str] = tuple(METRIC_KEY)) -> str:
    """Append metric rows whose ``key`` is not in the table yet, so a rerun of the same job
    appends nothing."""
    spark = rows.sparkSession
    rows = rows.select(*METRIC_COLUMNS).dropDuplicates(list(key))
    existing = read_existing(spark, folder, METRIC_SCHEMA)
    if existing is not None:
        rows = rows.join(existing.select(*key), list(key), "left_anti")
    rows.write.mode("append").parquet(folder)
    return folder


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(METRIC_SCHEMA).parquet(folder)


def write_scores(scores: DataFrame, folder: str, mode: str = "append") -> str:
    """Write ``(Filename, Class)`` score rows as Parquet files under ``folder``."""
    scores.select("Filename", "Class").write.mode(mode).parquet(folder)
    return folder


def read_scores(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """All score files of several scoring runs as one table (UNION ALL)."""
    return spark.read.schema("Filename string, Class string").parquet(*folders)
