"""Numbering all rows of a table by an order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.session import materialize


def with_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 1, in ``order``, which should be a total order.

    Spark sorts by ranges of ``order``. A row's rank is its place in its range plus the rows of
    all ranges before; only one row per range meets in a single task.
    """
    placed = materialize(df.orderBy(*order).select(
        F.struct("*").alias("_row"), F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
              .select("_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead")))
    return (placed.join(F.broadcast(ranges), "_range")
            .select("_row.*", (F.col("_ahead") + F.col("_at") - F.col("_first") + 1).alias(rank_col)))
