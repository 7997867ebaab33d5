"""What the text operators share: reading their tables, word patterns and id hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.session import ship_package
from embag.sources.tables import read_table

# Text handled at once by a Python worker, which bounds its memory.
RUN_BYTES = 4 << 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def input_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of an input table; Python workers get this package first."""
    ship_package(spark)
    return read_table(spark, data_dir, name).select(*columns)


def ascii_lower(text: Column | str) -> Column:
    """A-Z lower-cased; every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(id_col: Column | str, folds: int) -> Column:
    """The fold of a row, from CRC-32 of its id as text; a null id is in fold 0."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % folds, F.lit(0))


def text_runs(batch: pa.RecordBatch, column: int, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in runs of about ``size`` bytes of text in ``column``; one text is never split."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)
