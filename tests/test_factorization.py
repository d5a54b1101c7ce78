"""ALS laws: dense ids, dot-product scores, cold rows dropped, rescaled range, recommendations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from likewise.session import materialize
from tests.helpers import new_shuffle_files, shuffle_files

R = "user_id long, item_id long, rating double"
BIG = 2**40  # ids beyond 32 bits


def _train(spark):
    rnd = random.Random(11)
    rows = [(BIG + u, BIG * 2 + i, float(1 + (u + i) % 5)) for u in range(30) for i in range(20)
            if rnd.random() < 0.5]
    return spark.createDataFrame(rows, R)


def test_a_written_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = materialize(_train(spark).repartition(3).groupBy("user_id").count())
    assert not new_shuffle_files(spark, before)
    assert table.count() == 30
