"""Differences between two versions of a similar-pairs table, and applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["id_a", "id_b"]


def pair_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id_a, id_b, change, old_similarity, new_similarity) for pairs that differ.

    Both versions hold (id_a, id_b, similarity), each pair once. ``change`` is
    ``added``, ``dropped`` or ``changed``.
    """
    both = (old.select(*PAIR, F.col("similarity").alias("old_similarity"))
            .join(new.select(*PAIR, F.col("similarity").alias("new_similarity")), PAIR, "full_outer"))
    change = (F.when(F.col("old_similarity").isNull(), "added")
              .when(F.col("new_similarity").isNull(), "dropped").otherwise("changed"))
    return (both.where(~F.col("old_similarity").eqNullSafe(F.col("new_similarity")))
            .select(*PAIR, change.alias("change"), "old_similarity", "new_similarity"))


def apply_pair_changes(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """``pairs`` (id_a, id_b, similarity) after the changes; applying them again changes nothing."""
    now = changes.where("new_similarity is not null").select(*PAIR, F.col("new_similarity").alias("similarity"))
    return pairs.select(*PAIR, "similarity").join(changes, PAIR, "left_anti").unionByName(now)
