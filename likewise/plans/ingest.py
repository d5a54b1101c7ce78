"""Loading and maintaining the rating and viewing tables.

Batch jobs never delete or replace data. Those with a ``run`` number, such as
20240501, write each table to ``<table>/batch=<run>/attempt=<id>``; only attempts with a
``_SUCCESS`` marker count, and the highest run is the current version. A job that
was stopped midway is finished by starting it again with the same arguments:
tables that the run has committed are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from likewise.operators import activity as V
from likewise.operators import current as CUR
from likewise.operators import matrix as M
from likewise.operators import minhash as J
from likewise.sources import rating_lines as RL
from likewise.sources import tables as T
from likewise.sources.text_files import write_similar_pairs
from likewise.streaming.common import epoch_done, new_attempt, read_epoch, write_epoch


def parsed_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line classified as header, blank, valid or rejected."""
    return RL.parse_rating_lines(T.rating_lines(spark, tables_dir))


def ingest_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings of every valid delivered line, keyed by (file_name, line_no)."""
    return RL.valid_ratings(parsed_rating_lines(spark, tables_dir))


def rating_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines with the first reason each fails."""
    return RL.rejected_lines(parsed_rating_lines(spark, tables_dir))


def rating_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header, blank, valid and rejected line counts."""
    return RL.line_quality(parsed_rating_lines(spark, tables_dir))


def run_ingest_rating_files(spark: SparkSession, tables_dir: str, out_path: str, run: int = 0) -> DataFrame:
    """Batch job: write the typed ratings and the quarantine as parquet tables; both come from one parse."""
    parsed = parsed_rating_lines(spark, tables_dir).persist()
    try:
        write_epoch(RL.valid_ratings(parsed), f"{out_path}/ratings", run)
        write_epoch(RL.rejected_lines(parsed), f"{out_path}/rejects", run)
    finally:
        parsed.unpersist()
    return read_epoch(spark, f"{out_path}/ratings", run)


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rating per (user, item) over the rating table and all valid deliveries."""
    table = CUR.table_candidates(T.video_ratings(
        spark, tables_dir, ("user_id", "item_id", "rating", "rated_at", "loaded_at")))
    deliveries = CUR.delivery_candidates(ingest_rating_files(spark, tables_dir))
    return CUR.latest_per_cell(table.unionByName(deliveries))


def upsert_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged current-ratings table: user_id, item_id, rating, rated_at, source."""
    return current_ratings(spark, tables_dir).select(*CUR.CURRENT_COLUMNS)


def run_upsert_current_ratings(spark: SparkSession, current_path: str, deliveries: DataFrame,
                               out_path: str) -> DataFrame:
    """Batch job: merge parsed deliveries into a stored current table, writing a new version.

    The stored table is kept in candidate layout (with its tie-break columns),
    so applying the same deliveries again reproduces the same table.
    """
    current = spark.read.parquet(current_path)
    merged = CUR.upsert_current(current, deliveries)
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def nightly_similar_items_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard >= 0.5 item pairs over the current ratings after merging deliveries."""
    cur = current_ratings(spark, tables_dir)
    return J.jaccard_similar_items(M.interactions(cur), 0.5, 300, 3)


def run_nightly_similar_items_refresh(spark: SparkSession, tables_dir: str, out_path: str, run: int = 0) -> DataFrame:
    """Batch job: ingest and quarantine, write current ratings, then a new version of the pairs.

    Every step reads the previous step's committed output. The pairs are written
    as a table and as sorted text lines.
    """
    deliveries = CUR.delivery_candidates(run_ingest_rating_files(spark, tables_dir, f"{out_path}/ingest", run))
    table = CUR.table_candidates(T.video_ratings(
        spark, tables_dir, ("user_id", "item_id", "rating", "rated_at", "loaded_at")))
    write_epoch(CUR.latest_per_cell(table.unionByName(deliveries)), f"{out_path}/current", run)
    if not epoch_done(spark, f"{out_path}/similar_pairs", run):
        current = read_epoch(spark, f"{out_path}/current", run)
        write_epoch(J.jaccard_similar_items(M.interactions(current), 0.5, 300, 3), f"{out_path}/similar_pairs", run)
    pairs = read_epoch(spark, f"{out_path}/similar_pairs", run)
    if not epoch_done(spark, f"{out_path}/similar_pairs_text", run):
        write_similar_pairs(pairs, new_attempt(f"{out_path}/similar_pairs_text", run))
    return pairs


def dedupe_view_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewing log with re-delivered copies removed (earliest arrival kept)."""
    return V.dedupe_views(T.view_log(spark, tables_dir, V.VIEW_COLUMNS))


def run_dedupe_view_log(spark: SparkSession, tables_dir: str, out_path: str, run: int = 0) -> DataFrame:
    """Batch job: write the de-duplicated log as a parquet table."""
    write_epoch(dedupe_view_log(spark, tables_dir), out_path, run)
    return read_epoch(spark, out_path, run)


def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated item: rows, rated rows, raters, mean rating, distinct views and title."""
    return V.item_rating_summary(T.video_ratings(spark, tables_dir),
                                 T.view_log(spark, tables_dir, ("item_id", "view_id")),
                                 T.titles(spark, tables_dir, ("item_id", "title")))


def approx_distinct_viewers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct viewers per item."""
    return V.approx_distinct_per_item(T.view_log(spark, tables_dir, ("item_id", "user_id")))


def approx_rating_quantiles_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile rating per item."""
    return V.approx_quantiles_per_item(T.video_ratings(spark, tables_dir, ("item_id", "rating")))


def approx_top_viewed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most viewed items with their view-row counts."""
    return V.top_viewed_items(T.view_log(spark, tables_dir, ("item_id",)), 100)
