"""Hold-out split, profiles, means, fold, rescale and error metrics on hand-worked inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from likewise.functions.stats import fold_out_of_range
from likewise.operators import matrix as M

R = "user_id long, item_id long, rating double"


def test_holdout_split_removes_every_copy_of_a_held_out_triple(spark):
    ratings = spark.createDataFrame([(0, 0, 5.0), (0, 0, 5.0), (0, 1, 3.0), (0, 1, 3.0), (1, 0, 2.0),
                                     (2, 2, None)], R)
    test = spark.createDataFrame([(0, 0, 5.0), (1, 0, 4.0)], R)
    got = sorted(tuple(r) for r in M.holdout_split(ratings, test).collect())
    assert got == [(0, 1, 3.0), (0, 1, 3.0), (1, 0, 2.0)]


def test_profiles_average_repeats_and_means_count_every_row(spark):
    train = spark.createDataFrame([(0, 0, 1.0), (0, 0, 3.0), (0, 1, 5.0)], R)
    prof = M.rating_profiles(train, "user_id").collect()[0]
    assert dict(prof["profile"]) == {0: 2.0, 1: 5.0}
    assert (prof["n_items"], prof["n_rows"]) == (2, 3)
    mean = M.mean_ratings(train, "user_id").collect()[0]
    assert mean["mean_rating"] == pytest.approx(3.0)


def test_leave_one_out_mean_is_null_for_a_single_cell(spark):
    train = spark.createDataFrame([(0, 0, 1.0), (0, 1, 3.0), (0, 1, 5.0), (1, 0, 2.0)], R)
    loo = {(r["user_id"], r["item_id"]): r["loo_mean"]
           for r in M.leave_one_out_means(M.rating_cells(train)).collect()}
    assert loo == {(0, 0): 4.0, (0, 1): 1.0, (1, 0): None}


def test_fold_moves_out_of_range_estimates_once(spark):
    df = spark.createDataFrame([(e,) for e in (5.5, 5.0, 0.5, -1.0, -4.0)], "e double")
    got = [r[0] for r in df.select(fold_out_of_range(F.col("e"), F.lit(4.0))).collect()]
    assert got == [3.5, 5.0, 0.5, 1.0, -2.0]
