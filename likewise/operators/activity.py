"""Viewing-log clean-up, popularity summaries and bounded-error sketches.

Every per-item figure here is an aggregate with a mergeable partial state
(counts, sums, HyperLogLog++, Greenwald-Khanna quantile summaries), so a
trailer holding a large share of all views is pre-aggregated on every
partition before its single final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIEW_COLUMNS = ("view_id", "user_id", "item_id", "started_at", "received_at",
                "watch_seconds", "device")


def dedupe_views(views: DataFrame) -> DataFrame:
    """One row per view_id: the copy with the earliest received_at, columns unchanged."""
    others = [c for c in VIEW_COLUMNS if c != "view_id"]
    first = views.groupBy("view_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_first"))
    return first.select("view_id", *[F.col(f"_first.{c}").alias(c) for c in others])


def item_rating_summary(ratings: DataFrame, views: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rated item: rows, rated rows, distinct raters, mean rating, distinct views, title."""
    rated = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("mean_rating"))
    viewed = views.groupBy("item_id").agg(F.count_distinct("view_id").alias("n_views"))
    return (rated.join(viewed, "item_id", "left")
            .join(titles.select("item_id", "title"), "item_id", "left")
            .select("item_id", "n_rows", "n_rated", "n_raters", "mean_rating",
                    F.coalesce("n_views", F.lit(0)).cast("bigint").alias("n_views"), "title"))


def approx_distinct_per_item(views: DataFrame, of: str = "user_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``of`` per item (relative standard deviation ``rsd``)."""
    return views.groupBy("item_id").agg(F.approx_count_distinct(of, rsd).cast("bigint").alias("viewers"))


def approx_quantiles_per_item(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item with ratings: exact n and approximate median and 90th percentile.

    Spark's percentile_approx keeps a mergeable summary whose rank error is at
    most n / accuracy, and always returns a value that occurs in the data.
    """
    r = ratings.where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (r.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("item_id", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")))


def top_viewed_items(views: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items with most view rows and their counts.

    Counts are exact partial-aggregated totals, so the count error is zero and
    the list is the true top k (ties broken by the smaller item id); the final
    ``k`` rows come from a distributed take-ordered.
    """
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_views"))
    return counts.orderBy(F.col("est_views").desc(), F.col("item_id")).limit(k)
