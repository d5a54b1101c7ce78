"""What viewers really watch: completion, what they start next, and titles watched alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likewise.operators.pairs import top_k_per_group
from likewise.operators.weighted_sets import similar_by_weight
from likewise.plans.ingest import dedupe_view_log
from likewise.sources import tables as T


def seconds_seen(stretches: DataFrame) -> DataFrame:
    """(item_id, user_id, seconds): the length of the union of each viewer's stretches [begin, end) of a title."""
    # One row per beginning: however often a viewer repeats a title, its length bounds their rows.
    longest = stretches.groupBy("item_id", "user_id", "begin").agg(F.max("end").alias("end"))
    before = Window.partitionBy("item_id", "user_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("begin"), F.coalesce(F.max("end").over(before), F.col("begin")))
    return (longest.withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy("item_id", "user_id").agg(F.sum("fresh").alias("seconds")))


def watch_completion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: viewers, those who saw at least 90% of it, and the mean share of the title that they saw."""
    titles = (T.titles(spark, tables_dir, ("item_id", "title", "runtime_min")).where("runtime_min > 0")
              .select("item_id", "title", (F.col("runtime_min").cast("long") * 60).alias("length")))
    played = T.read_table(spark, tables_dir, "playback_stretches", ("item_id", "user_id", "from_second", "to_second"))
    cut = (played.where("to_second is not null").join(titles.select("item_id", "length"), "item_id")
           .select("item_id", "user_id", F.greatest("from_second", F.lit(0)).cast("long").alias("begin"), F.least("to_second", "length").alias("end"))
           .where("end > begin"))
    return (seconds_seen(cut).join(titles, "item_id").groupBy("item_id", "title")
            .agg(F.count(F.lit(1)).alias("n_viewers"), F.count_if(F.col("seconds") * 10 >= F.col("length") * 9).alias("n_finished"),
                 F.avg(F.col("seconds") / F.col("length")).alias("mean_share")))


def watch_next_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every title, the ``k`` titles most often started right after it in the same session."""
    played = T.read_table(spark, tables_dir, "playback_stretches", ("session_id", "user_id", "item_id", "played_at"))
    first = (played.where("played_at is not null").groupBy("session_id", "user_id", "item_id").agg(F.min("played_at").alias("at")))
    following = F.lead("item_id").over(Window.partitionBy("session_id", "user_id").orderBy("at", "item_id"))
    steps = (first.withColumn("next_item_id", following).where("next_item_id is not null")
             .groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("n_sessions")))
    left = steps.groupBy("item_id").agg(F.sum("n_sessions").alias("total"))
    top = top_k_per_group(steps, "item_id", [F.desc("n_sessions"), F.asc("next_item_id")], k, spread_by="next_item_id")
    return top.join(left, "item_id").select("item_id", F.col("rank").cast("int").alias("rank"), "next_item_id", "n_sessions",
                                            (F.col("n_sessions") / F.col("total")).alias("share"))


def weighted_similar_items_from_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title pairs watched by the same people for similar lengths of time: weighted Jaccard >= 0.5 of watch seconds."""
    views = dedupe_view_log(spark, tables_dir).where("watch_seconds > 0")
    return similar_by_weight(views.groupBy("item_id", "user_id").agg(F.sum("watch_seconds").alias("w")))
