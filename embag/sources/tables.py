"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """What changes whenever the table's files do: their names, sizes and times.

    Results stored under a key with this version and the application's id are never read
    for changed input, nor overwritten by another application.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return "|".join([table_path(data_dir, name), spark.sparkContext.applicationId, *found])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
