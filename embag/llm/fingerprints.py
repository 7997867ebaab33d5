"""Document fingerprints that tell how much two versions of a text differ.

A fingerprint is an invertible Bloom lookup table of the text's passages. Every passage's
digest is added to one cell in each of three tables; a cell holds how many digests it got
and their XOR. Subtracting two fingerprints cancels what the texts share. A cell left with
one digest gives it away, which is then taken out of its other cells too, and so on until
all differing passages are known. If the tables are too small for that, larger ones are
built from the digests and peeled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from embag.llm.inputs import input_table
from embag.session import cut_lineage

TABLES = 3
# Cells per table of a fingerprint, and how many times larger each further try is.
CELLS, LARGER = 8, 64
PEELINGS = 9
# A passage ends at white space after a sign that is neither letter nor digit.
PASSAGE_ENDS = r"(?<=[^\p{L}\p{N}\s])\s+|\n+"
# Documents per range of ids, and the most ranges, which bounds the table of range starts.
RANGE_ROWS, MAX_RANGES = 1024, 100_000
CHECKED = 0xFFFF


def _sealed(digest: Column) -> Column:
    """A digest whose last 16 bits check the others, so that a XOR of several digests shows."""
    body = digest.bitwiseAND(F.lit(~CHECKED))
    return body.bitwiseOR(F.xxhash64(body).bitwiseAND(F.lit(CHECKED)))


def passages(text: Column) -> Column:
    """The digests of a text's distinct passages."""
    parts = F.filter(F.split(text, PASSAGE_ENDS), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: _sealed(F.xxhash64(p))))


def _cell(digest: Column, table: int, cells: int) -> Column:
    return (F.pmod(F.xxhash64(digest, F.lit(table), F.lit(cells)), F.lit(cells)) + table * cells).cast("int")


def sketch(rows: DataFrame, keys: list[str], digests: Column, cells: int) -> DataFrame:
    """``keys`` plus ``cell``, ``n`` and ``digest``: the cells in use of the ``digests`` of each row.

    ``digests`` is an ``array<struct<digest, n>>``; n is 1, or -1 for what is subtracted.
    """
    each = rows.select(*keys, F.explode(digests).alias("d")).select(*keys, "d.digest", "d.n")
    each = each.select(*keys, "n", "digest", F.explode(F.array(*(_cell(F.col("digest"), t, cells) for t in range(TABLES)))).alias("cell"))
    return _summed(each, keys)


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest")).where("n <> 0 OR digest <> 0")


def peel(cells: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``keys`` plus ``differing`` (digests recovered) and ``stuck`` (cells left) of subtracted sketches.

    Each step looks at one table, in which a digest has a single cell. Recovered digests
    are counted in cell -1. Sketches that cancel entirely have no row.
    """
    for step in range(PEELINGS):
        table = step % TABLES
        alone = F.col("cell").between(table * size, (table + 1) * size - 1) & (F.abs("n") == 1) & (F.col("digest") == _sealed(F.col("digest")))
        entry = lambda cell, n, digest: F.struct(cell.alias("cell"), n.cast("long").alias("n"), digest.cast("long").alias("digest"))
        taken = [entry(_cell(F.col("digest"), t, size), -F.col("n"), F.col("digest")) for t in range(TABLES) if t != table]
        moved = F.when(alone, F.array(entry(F.lit(-1), F.lit(1), F.lit(0)), *taken)).otherwise(F.array(entry(F.col("cell"), F.col("n"), F.col("digest"))))
        cells = _summed(cells.select(*keys, F.explode(moved).alias("e")).select(*keys, "e.*"), keys)
    return cells.groupBy(*keys).agg(F.sum(F.when(F.col("cell") < 0, F.col("n")).otherwise(0)).alias("differing"),
                                    F.count_if(F.col("cell") >= 0).alias("stuck"))


def _signed(plus: str, minus: str) -> Column:
    side = lambda column, n: F.transform(column, lambda d: F.struct(d.alias("digest"), F.lit(n).cast("long").alias("n")))
    return F.concat(side(plus, 1), side(minus, -1))


def differing_passages(pairs: DataFrame, keys: list[str], left: str, right: str) -> DataFrame:
    """``keys`` plus ``differing``: how many passages are in only one of the arrays ``left`` and ``right``.

    Pairs without any difference have no row. ``keys`` must identify the rows of ``pairs``.
    """
    size, found = CELLS, None
    while True:
        peeled = cut_lineage(peel(sketch(pairs, keys, _signed(left, right), size), keys, size))
        done = peeled.where("stuck = 0").select(*keys, "differing")
        found = done if found is None else found.unionByName(done)
        stuck = peeled.where("stuck > 0").select(*keys)
        if stuck.isEmpty():
            return found
        pairs, size = pairs.join(stuck, keys, "left_semi"), size * LARGER


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` plus ``range``, ``place`` and ``following``, a struct of the next row's ``columns``.

    Rows are in order of id, null ids first, equal ids by ``columns``; the first row follows
    the last. Ids are cut in ranges of about ``RANGE_ROWS`` rows. The first rows of each
    range are also put at the end of the range before, so each range is ordered by itself.
    """
    low, high, n = docs.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1))).first()
    ranges = max(1, min(n // RANGE_ROWS, MAX_RANGES))
    width = max((float(high or 0) - float(low or 0)) / ranges, 1.0)
    rows = docs.withColumn("range", F.coalesce(F.floor((F.col(id_col).cast("double") - float(low or 0)) / width), F.lit(0)).cast("int"))
    first = rows.groupBy("range").agg(F.min(F.struct(F.col(id_col).isNotNull().alias("known"), F.col(id_col).alias("id"))).alias("first"))
    before = F.coalesce(F.lag("range").over(W.orderBy("range")), F.max("range").over(W.partitionBy()))
    first = F.broadcast(first.select(F.col("range").alias("own"), F.col("first.id").alias("first_id"), before.alias("before")))
    guests = rows.join(first, (F.col("range") == F.col("own")) & F.col(id_col).eqNullSafe(F.col("first_id")))
    guests = guests.withColumn("range", F.col("before")).select(*rows.columns, F.lit(True).alias("guest"))
    ordered = W.partitionBy("range").orderBy("guest", F.asc_nulls_first(id_col), *columns)
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests)
    placed = both.withColumns({"place": F.row_number().over(ordered), "following": F.lead(F.struct(*columns)).over(ordered)})
    return placed.where(~F.col("guest")).drop("guest")


def _cut_in_place(rows: DataFrame) -> DataFrame:
    """Checkpoint rows that are partitioned by range, so that Spark still knows it afterwards.

    Then nothing that is grouped by range and place is shuffled again. Adaptive execution
    would forget the partitioning, so it is off for this one step.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(setting)
    conf.set(setting, "false")
    try:
        return cut_lineage(rows)
    finally:
        conf.set(setting, adaptive)


def likeness(differing: Column, total: Column) -> Column:
    """The share of both texts' ``total`` passages that they have in common; 1 for two empty texts."""
    return F.when(total == 0, 1.0).otherwise(1 - F.coalesce(differing, F.lit(0)) / total)


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they and the next text are.

    In the edited version, the last quarter of the characters gives way to as many from the
    start of the next document, or to all it has. Null texts count as empty. Repeated rows
    follow each other. Returns ``id_col, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A fingerprint lists its used cells as
    ``cell:count:digests``; equal texts have equal ones, and an empty text's is empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = with_next(texts, "id", ["text"]).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("following.text", quarter))
    rows = texts.withColumn("edited", edited).select(
        "range", "place", "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), passages(F.col("text")).alias("own"),
        passages(F.col("edited")).alias("changed"), passages(F.col("following.text")).alias("next"))
    rows = _cut_in_place(rows)

    keys = ["range", "place", "version"]
    one = lambda digests: F.transform(digests, lambda d: F.struct(d.alias("digest"), F.lit(1).cast("long").alias("n")))
    versions = rows.select("range", "place", F.explode(F.array(*(F.struct(F.lit(v).alias("version"), F.col(v).alias("digests")) for v in ("own", "changed")))).alias("v"))
    cells = sketch(versions.select("range", "place", "v.*"), keys, one("digests"), CELLS)
    shown = F.struct("cell", F.concat_ws(":", "cell", "n", F.lower(F.hex("digest"))).alias("shown"))
    prints = cells.groupBy("range", "place").agg(*(F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("version") == v, shown))),
                                                                            lambda c: c["shown"]), " ").alias(f"{v}_print") for v in ("own", "changed")))
    pairs = rows.select("range", "place", "own", F.explode(F.array(*(F.struct(F.lit(v).alias("version"), F.col(v).alias("other")) for v in ("changed", "next")))).alias("v"))
    found = differing_passages(pairs.select("range", "place", "own", "v.*"), keys, "own", "other")
    found = found.groupBy("range", "place").agg(*(F.max(F.when(F.col("version") == v, F.col("differing"))).alias(f"{v}_differing") for v in ("changed", "next")))
    sizes = [F.size(v).alias(f"{v}_size") for v in ("own", "changed", "next")]
    joined = rows.select("range", "place", "id", "n_chars", "edited_sha256", *sizes).join(prints, ["range", "place"], "left").join(found, ["range", "place"], "left")
    return joined.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", F.coalesce("own_print", F.lit("")).alias("fingerprint"),
        F.coalesce("changed_print", F.lit("")).alias("edited_fingerprint"),
        likeness(F.col("changed_differing"), F.col("own_size") + F.col("changed_size")).alias("near_edited"), likeness(F.col("next_differing"), F.col("own_size") + F.col("next_size")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_versions(input_table(spark, data_dir, "documents", "doc_id", "text"))
