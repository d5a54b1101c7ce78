"""Blending, ranked lists and error intervals against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from likewise.plans import prediction, quality
from tests.helpers import data_root


@pytest.fixture
def tables():
    return str(data_root() / "sf0.001")


def test_blend_follows_from_its_own_columns(spark, tables, tmp_folder):
    report = quality.run_blended_rating_predictions(spark, tables, tmp_folder).first()
    rows = spark.read.parquet(f"{tmp_folder}/predictions").toPandas()
    assert spark.read.parquet(f"{tmp_folder}/weights").count() == 2
    for fold in (0, 1):
        other, own = rows[rows.fold != fold], rows[rows.fold == fold]
        design = [np.column_stack([np.ones(len(r)), r.user_cf, r.item_cf, r.factors]) for r in (other, own)]
        weights = np.linalg.lstsq(design[0], other.rating, rcond=None)[0]
        assert own.prediction.to_numpy() == pytest.approx(design[1] @ weights, abs=1e-6)
        assert ((own.user_id % 2 == own.item_id % 2) == (fold == 0)).all()
    assert report.n_rows == len(rows) and report.prediction_rmse == pytest.approx(((rows.rating - rows.prediction) ** 2).mean() ** 0.5)


def test_blend_of_dependent_inputs_still_fits_best(spark):
    rng = random.Random(1)
    rows = [(i % 2, 2.0 * x + 1, x, 3 * x, 7.0) for i in range(40) for x in [rng.random()]]
    table = spark.createDataFrame(rows, "fold int, rating double, user_cf double, item_cf double, factors double").withColumns(
        {"user_id": F.lit(1), "item_id": F.lit(2)})
    assert all(abs(r.prediction - r.rating) < 1e-9 for r in quality.blend(table, quality.blend_weights(table)).collect())
    half = table.where("fold = 0")
    assert {r.prediction for r in quality.blend(half, quality.blend_weights(half)).collect()} == {None}


def test_error_intervals_are_those_of_a_plain_bootstrap(spark):
    rng = np.random.default_rng(4)
    users = np.repeat(np.arange(300), rng.integers(1, 12, 300))
    rating = rng.integers(1, 6, len(users)).astype(float)
    base, better = rating + rng.normal(0, 1, len(users)), rating + rng.normal(0, 0.9, len(users))
    better[rng.random(len(users)) < 0.1] = np.nan
    table = [(int(u), float(r), float(b), None if np.isnan(m) else float(m), None) for u, r, b, m in zip(users, rating, base, better)]
    scored = spark.createDataFrame(table, "user_id long, rating double, base double, better double, none double")
    got, again = ({r.method: r for r in quality.error_intervals(scored.repartition(n), ["base", "better", "none"], "base").collect()} for n in (1, 7))
    rows_of = [np.flatnonzero(users == u) for u in range(300)]
    draws = []
    for _ in range(2000):
        at = np.concatenate([rows_of[u] for u in rng.integers(0, 300, 300)])
        both = at[~np.isnan(better[at])]
        own = np.sqrt(np.mean((rating - better)[both] ** 2))
        draws.append((own, np.sqrt(np.mean((rating - base)[both] ** 2)) - own))
    for name, values in zip(("rmse", "gain"), np.array(draws).T):
        low, high = np.quantile(values, [0.025, 0.975])
        assert abs(got["better"][f"{name}_low"] - low) < 0.1 * (high - low) and abs(got["better"][f"{name}_high"] - high) < 0.1 * (high - low)
        assert got["better"][f"{name}_low"] == pytest.approx(again["better"][f"{name}_low"])
    assert (got["base"].gain, got["base"].gain_low, got["base"].gain_high) == (0, 0, 0)
    assert got["none"].n_users == 0 and got["none"].rmse is None and got["none"].gain_low is None


def test_cross_validation_takes_ids_near_the_64_bit_limit(spark):
    """The fold of a cell is found without a product that leaves 64 bits."""
    ids = [2**63 - 1, 2**62 + 3, -5, 7]
    folds = prediction.fold_of(5)
    rows = spark.createDataFrame([(u, i) for u in ids for i in ids], "user_id long, item_id long").withColumn("fold", folds).collect()
    assert all(r.fold == (7 * r.user_id + 3 * r.item_id) % 5 for r in rows)


