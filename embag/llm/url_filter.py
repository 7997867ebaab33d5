"""Allowing and blocking URLs by rules and, where no rule fits, by their spelling.

Gradient-boosted trees judge lexical features: length, depth, digit ratio, character
entropy, parameter counts and how often the labelled URLs of the same host suffix are
blocked. The rules' own verdicts are the labels to learn from.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embag.llm.inputs import ascii_lower, input_table
from embag.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
# Labelled URLs the trees are fitted on, drawn by a hash of the URL; suffix statistics use all.
TRAINING_URLS = 20_000
FEATURES = ["chars", "host_chars", "labels", "depth", "digits", "marks", "entropy", "params", "suffix_blocked", "suffix_seen"]


class Rule(NamedTuple):
    """A verdict for the paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"),
         Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/")]


def with_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty without a ``://``."""
    rest = F.coalesce(F.get(F.split(url_col, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.regexp_replace(rest, "^[^/?#]*", ""), "^[^?#]*", 0)
    return urls.withColumns({"host": ascii_lower(host), "path": path})


def longest_rule(rules: Sequence[Rule]) -> Column:
    """``struct<size, rule, verdict>`` of the longest rule that fits ``host`` and ``path``, else null."""
    fitting = [F.when((F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _with_spelling(urls: DataFrame, url_col: str) -> DataFrame:
    """The features that depend on the URL alone."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    return urls.withColumns({
        "suffix": F.substring_index("host", ".", -2),
        "chars": F.length(url).cast("double"), "host_chars": F.length("host").cast("double"),
        "labels": count(F.col("host"), r"\."), "depth": count(F.col("path"), "/[^/]"),
        "digits": count(url, "[0-9]") / size, "marks": count(url, "[^A-Za-z0-9]") / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "params": count(url, "[?&][^=&#]+=")})


def _fit(labelled: DataFrame, training_urls: int) -> GBTClassificationModel | None:
    """Trees that tell blocked URLs from allowed ones; None unless there are both."""
    total, blocked = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if not 0 < blocked < total:
        return None
    share = min(1.0, training_urls / total)
    drawn = labelled.where(F.pmod(F.xxhash64("host", "path", "chars"), F.lit(1 << 30)) < share * (1 << 30))
    # Read once, as every level of every tree passes over them again.
    drawn = cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn)
                        .select("features", "blocked").coalesce(4))
    if drawn.select("blocked").distinct().count() < 2:
        return None
    return GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=3, seed=1).fit(drawn)


def judge_urls(urls: DataFrame, rules: Sequence[Rule] = tuple(RULES), url_col: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """``urls`` plus ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of those names).

    The longest fitting rule decides; its text is in ``rule``. Other URLs, null and broken
    ones included, have no rule and get the trees' verdict, or ``allow`` when the rules
    don't label both kinds. Every row is judged by itself, so repeated rows stay.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    source = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    rows = with_parts(urls.select(source, F.col(url_col).alias("address")), "address").withColumn("fit", longest_rule(rules))
    rows = _with_spelling(rows, "address").withColumn("blocked", (F.col("fit.verdict") == BLOCK).cast("double"))
    suffixes = rows.where("fit IS NOT NULL").groupBy("suffix").agg(F.sum("blocked").alias("bad"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(suffixes, "suffix", "left").withColumns({
        "suffix_blocked": (F.coalesce("bad", F.lit(0.0)) + 1) / (F.coalesce("n", F.lit(0)) + 2),
        "suffix_seen": F.log1p(F.coalesce("n", F.lit(0)))})
    trees = _fit(rows.where("fit IS NOT NULL"), training_urls)
    if trees is None:
        judged, learned = rows, F.lit(ALLOW)
    else:
        judged = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("row.*", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(input_table(spark, data_dir, "pages", "page_id", "url")).drop("url")
