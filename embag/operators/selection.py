"""Model selection over evaluation results.

A candidate is a result with a usable accuracy (not null, not NaN). The winner has the
highest accuracy; equal accuracies go to the earlier ``finished_at``, then the lower
``result_id``. The choice is one ``min_by`` over a composite key, which Spark combines
map-side, so selecting among any number of results is a single partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = ["result_id", "run_id", "config_id", "acc", "model_dir"]


def candidates(results: DataFrame, acc: str = "acc") -> DataFrame:
    return results.where(F.col(acc).isNotNull() & ~F.isnan(acc))


def _rank_key(acc: str, tie: Sequence[str]):
    return F.struct((-F.col(acc)).alias("__neg_acc"), *(F.col(c) for c in tie))


def best_by(df: DataFrame, by: Sequence[str], columns: Sequence[str], acc: str = "acc",
            tie: Sequence[str] = ("finished_at", "result_id")) -> DataFrame:
    """The winning row of each ``by`` group (one row overall when ``by`` is empty), with
    ``n_candidates``."""
    c = candidates(df, acc)
    winner = F.min_by(F.struct(*(F.col(x) for x in columns)), _rank_key(acc, tie)).alias("__w")
    agg = c.groupBy(*by).agg(winner, F.count(F.lit(1)).alias("n_candidates"))
    return agg.select(*by, *(F.col(f"__w.{x}").alias(x) for x in columns), "n_candidates")


def select_best_model(results: DataFrame) -> DataFrame:
    """One row for the winner among all results; none when there is no candidate."""
    return best_by(results, [], RESULT_COLUMNS).where(F.col("n_candidates") > 0).drop("n_candidates")


def improvements(results: DataFrame) -> DataFrame:
    """The candidates that beat every earlier one, in the order of ``finished_at``, then ``result_id``.

    Days are compared by their maxima first, a table of one row per day; only results above
    all earlier days' are then ordered within their day.
    """
    rows = candidates(results).withColumn("__day", F.to_date("finished_at"))
    so_far = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("__day").agg(F.max("acc").alias("__best")).select("__day", F.max("__best").over(so_far).alias("__before"))
    above = rows.join(days, "__day").where(F.col("__before").isNull() | (F.col("acc") > F.col("__before")))
    earlier = Window.partitionBy("__day").orderBy("finished_at", "result_id").rowsBetween(Window.unboundedPreceding, -1)
    found = above.withColumn("__before", F.max("acc").over(earlier)).where(F.col("__before").isNull() | (F.col("acc") > F.col("__before")))
    return found.drop("__day", "__before")


def best_model_per_config(results: DataFrame, configs: DataFrame) -> DataFrame:
    """Each configuration's winner with its epochs and max_len."""
    per = best_by(results, ["config_id"], ["result_id", "run_id", "acc", "model_dir"])
    return configs.select("config_id", "epochs", "max_len").join(per, "config_id", "inner").select(
        "config_id", "epochs", "max_len", "result_id", "run_id", "acc", "model_dir", "n_candidates"
    )


def mark_winner(scores: DataFrame, order: Sequence, winner_col: str = "winner") -> DataFrame:
    """Add a boolean that is true on exactly one row, the first in ``order``.

    ``scores`` has one row per compared model (a small table).
    """
    first = scores.orderBy(*order).limit(1).select(F.lit(True).alias("__win"), *[F.col(c) for c in scores.columns])
    return scores.join(first, scores.columns, "left").select(
        *scores.columns, F.coalesce(F.col("__win"), F.lit(False)).alias(winner_col)
    )
