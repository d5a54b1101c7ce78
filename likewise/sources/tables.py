"""Readers for the service's parquet tables.

Every reader selects only the columns the job needs, so the parquet scan
reads just those columns, and filters stay pushable to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "item_id", "rating")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One table of the folder, ``{tables_dir}/{name}.parquet``, pruned to ``columns``."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def video_ratings(spark: SparkSession, tables_dir: str,
                  columns: tuple[str, ...] = RATING_COLUMNS) -> DataFrame:
    """The rating table of record (user_id, item_id, rating, rated_at, loaded_at)."""
    return read_table(spark, tables_dir, "video_ratings", columns)


def holdout_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out ratings to predict (user_id, item_id, rating)."""
    return read_table(spark, tables_dir, "holdout_ratings", RATING_COLUMNS)


def view_log(spark: SparkSession, tables_dir: str,
             columns: tuple[str, ...] | None = None) -> DataFrame:
    """The viewing log, one row per delivered viewing event."""
    return read_table(spark, tables_dir, "view_log", columns)


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivered CSV rating lines (file_name, line_no, line)."""
    return read_table(spark, tables_dir, "rating_lines", ("file_name", "line_no", "line"))


def titles(spark: SparkSession, tables_dir: str,
           columns: tuple[str, ...] | None = None) -> DataFrame:
    """The title catalogue, one row per item_id."""
    return read_table(spark, tables_dir, "titles", columns)


def curated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editorial list of similar titles (item_a, item_b, source)."""
    return read_table(spark, tables_dir, "curated_pairs", ("item_a", "item_b", "source"))


def rating_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who rated what: (item_id, user_id) of every rating row, the rating ignored."""
    return video_ratings(spark, tables_dir, ("item_id", "user_id"))


def view_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who watched what: (item_id, user_id) of every view_log row."""
    return view_log(spark, tables_dir, ("item_id", "user_id"))
