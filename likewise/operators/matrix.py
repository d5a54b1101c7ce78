"""Preparing the user-item matrix: hold-out split, cells, profiles, means.

The matrix stays in coordinate form (one row per rating) throughout. Per-entity
results come from partial (map-side) aggregation, never from collecting a
whole user's or item's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER, ITEM, RATING = "user_id", "item_id", "rating"


def holdout_split(ratings: DataFrame, test: DataFrame) -> DataFrame:
    """Training rows: rated rows whose whole (user, item, rating) triple is not in ``test``.

    An anti-join on all three values: a test row with another rating for the
    same cell removes nothing, one test row removes every copy of its triple,
    and surviving repeats stay as often as they occur. Null ratings are dropped.
    """
    rated = ratings.select(USER, ITEM, RATING).where(F.col(RATING).isNotNull())
    return rated.join(test.select(USER, ITEM, RATING), [USER, ITEM, RATING], "left_anti")


def interactions(df: DataFrame, item: str = ITEM, user: str = USER) -> DataFrame:
    """Distinct (item_id, user_id) pairs: who touched what, ratings ignored."""
    return df.select(F.col(item).alias(ITEM), F.col(user).alias(USER)).distinct()


def rating_cells(train: DataFrame) -> DataFrame:
    """One row per (user, item) cell with ``r``, the mean of its rows, and ``n_rows``."""
    return train.groupBy(USER, ITEM).agg(F.avg(RATING).alias("r"),
                                          F.count(F.lit(1)).alias("n_rows"))


def mean_ratings(train: DataFrame, by: str) -> DataFrame:
    """Mean training rating per user or item, every repeated row counted."""
    return train.groupBy(by).agg(F.avg(RATING).alias("mean_rating"),
                                 F.count(F.lit(1)).alias("n_rows"))


def global_mean(train: DataFrame) -> DataFrame:
    """One row: the mean of all training rows."""
    return train.agg(F.avg(RATING).alias("global_mean"))


def item_user_sets(inter: DataFrame) -> DataFrame:
    """Characteristic matrix: each item's distinct users, ascending, and their count."""
    return (inter.groupBy(ITEM)
            .agg(F.sort_array(F.collect_set(USER)).alias("users"))
            .select(ITEM, "users", F.size("users").cast("bigint").alias("n_users")))


def set_sizes(inter: DataFrame, by: str = ITEM, name: str = "n") -> DataFrame:
    """Number of distinct members per entity of a distinct interaction table."""
    return inter.groupBy(by).agg(F.count(F.lit(1)).alias(name))


def rating_profiles(train: DataFrame, by: str) -> DataFrame:
    """Rating profile per user (``by='user_id'``) or item: a map of the other id to the cell mean."""
    other = ITEM if by == USER else USER
    cells = rating_cells(train)
    return (cells.groupBy(by)
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(other, "r")))).alias("profile"),
                 F.count(F.lit(1)).alias("n_other"),
                 F.sum("n_rows").alias("n_rows"))
            .withColumnRenamed("n_other", "n_items" if by == USER else "n_users"))


def leave_one_out_means(cells: DataFrame) -> DataFrame:
    """Each cell with ``loo_mean``, the user's mean over their other cells (each once).

    Uses a per-user aggregate joined back, so a very active user is summed with
    partial aggregation instead of being sorted inside one window task.
    """
    per_user = cells.groupBy(USER).agg(F.sum("r").alias("_sum_r"),
                                       F.count(F.lit(1)).alias("_n_cells"))
    return (cells.join(per_user, USER)
            .select(USER, ITEM, "r",
                    F.try_divide(F.col("_sum_r") - F.col("r"),
                                 (F.col("_n_cells") - 1).cast("double")).alias("loo_mean")))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Distinct users, items and cells, all rows, and the widest user id plus one."""
    per_cell = ratings.groupBy(USER, ITEM).agg(F.count(F.lit(1)).alias("c"))
    return per_cell.agg(
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(ITEM).alias("n_items"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("c").cast("bigint").alias("n_rows"),
        (F.max(USER) + 1).alias("max_user_id_plus_one"))


def item_vectors(inter: DataFrame) -> DataFrame:
    """Sparse 0/1 vector per item over user ids, ascending by index, and its norm."""
    return (inter.groupBy(ITEM)
            .agg(F.sort_array(F.collect_set(USER)).alias("_u"))
            .select(ITEM,
                    F.transform("_u", lambda u: F.struct(u.alias("index"), F.lit(1.0).alias("value")))
                    .alias("entries"),
                    F.sqrt(F.size("_u").cast("double")).alias("norm")))
