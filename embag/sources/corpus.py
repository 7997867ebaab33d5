"""The labeled corpus: raw ``text<TAB>label`` lines to a validated table.

Each physical line is classified once:

- ``blank``: empty after removing one leading byte-order mark and stripping
  surrounding whitespace (Python's definition); dropped silently.
- ``malformed``: non-blank but without a tab; quarantined, never guessed at.
- ``kept``: text is the part before the first tab, label the part between the first
  and second tab (later fields are ignored); both are kept exactly.

Redelivered copies of a line share its ``line_id`` and are counted once. The corpus
keeps ``row_id`` (= ``line_id``) as its key because Spark tables have no row order;
file order is ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.functions.text import clean_line, field, has_tab
from embag.operators.ranks import exact_rank, file_order_rank

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id. Rows sharing a line id are identical copies, so dropping
    repeated whole rows keeps exactly one row per id.

    Distinct whole rows run as a hash aggregate that combines map-side, so a line
    delivered many times collapses before the shuffle (a ``dropDuplicates`` on the id
    alone would keep the string columns in a sort-based aggregate).
    """
    return lines.select(*LINE_COLUMNS).distinct()


def line_status(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``status`` ('blank', 'malformed', 'kept')."""
    clean = clean_line("line")
    return distinct_lines(lines).withColumn(
        "status",
        F.when(F.length(clean) == 0, F.lit("blank")).when(~has_tab(clean), F.lit("malformed")).otherwise(F.lit("kept")),
    )


def with_fields(statused: DataFrame) -> DataFrame:
    """Add ``clean``, ``text`` and ``label`` to lines with a ``status``."""
    kept = F.col("status") == "kept"
    df = statused.withColumn("clean", clean_line("line"))
    return df.withColumn("text", F.when(kept, field("clean", 0))).withColumn("label", F.when(kept, field("clean", 1)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean``, ``status`` ('blank', 'malformed', 'kept'), ``text`` and ``label``."""
    return with_fields(line_status(lines))


def parse_text_label(lines: DataFrame) -> DataFrame:
    """``(line_id, text, label, malformed)`` for every distinct non-blank line."""
    return (
        classify_lines(lines)
        .where(F.col("status") != "blank")
        .select("line_id", "text", "label", (F.col("status") == "malformed").alias("malformed"))
    )


def corpus_of(classified: DataFrame) -> DataFrame:
    """``(row_id, file_name, line_no, text, label)`` of classified lines that parse."""
    return classified.where(F.col("status") == "kept").select(
        F.col("line_id").alias("row_id"), "file_name", "line_no", "text", "label"
    )


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Malformed classified lines with their raw text and the reason they were set aside."""
    return classified.where(F.col("status") == "malformed").select(
        "line_id", "file_name", "line_no", "line", F.lit("no tab separating text and label").alias("reason")
    )


def report_of(classified: DataFrame) -> DataFrame:
    """Per file: lines read, blank, malformed and kept."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "malformed").alias("n_malformed"),
        F.count_if(F.col("status") == "kept").alias("n_kept"),
    )


def labeled_corpus(lines: DataFrame) -> DataFrame:
    """``(row_id, file_name, line_no, text, label)`` for every line that parses."""
    return corpus_of(classify_lines(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their raw text and the reason they were set aside."""
    return quarantine_of(classify_lines(lines))


def line_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, blank, malformed and kept (copies counted once)."""
    return report_of(classify_lines(lines))


def with_file_order(corpus: DataFrame, rank_col: str = "pos") -> DataFrame:
    """Add the 0-based position of each corpus row in file order."""
    return file_order_rank(corpus, "file_name", "line_no", rank_col)


def corpus_from_table(spark: SparkSession, path: str) -> DataFrame:
    """The labeled corpus from a Parquet table of raw lines."""
    return labeled_corpus(spark.read.parquet(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``file_name`` and 0-based ``line_no``, exactly numbered.

    Lines are read with ``spark.read.text`` (which keeps tabs and quotes as they are).
    Within one input split, ``monotonically_increasing_id`` follows file order, so the
    split start plus that id orders lines; the exact rank then numbers them per file.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("blk"),
        F.monotonically_increasing_id().alias("mid"),
    )
    ranked = exact_rank(raw, bucket=["file_name", "blk"], order=["mid"], rank_col="g")
    first = ranked.groupBy("file_name").agg(F.min("g").alias("g0"))
    numbered = ranked.join(first, "file_name").select(
        "file_name", (F.col("g") - F.col("g0")).alias("line_no"), "line", F.col("g").alias("line_id")
    )
    return numbered


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """``(row_id, file_name, line_no, text, label)`` from ``data.txt``-style files.

    ``row_id`` is the line's position over all files in path order. Malformed lines are
    left out here; use :func:`quarantined_lines` on :func:`read_numbered_lines` to list them.
    """
    return labeled_corpus(read_numbered_lines(spark, path))
