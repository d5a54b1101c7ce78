"""Sketch jobs against exact figures, within the errors that they allow."""

from __future__ import annotations

import math

import pandas as pd

from likewise.plans import ingest
from tests.helpers import data_root


def test_sketches_keep_their_error_bounds(spark):
    tables = data_root() / "sf0.001"
    views = pd.read_parquet(tables / "view_log.parquet", columns=["item_id", "user_id"])
    exact = views.groupby("item_id").user_id.nunique()
    viewers = ingest.approx_distinct_viewers_per_item(spark, str(tables)).toPandas().set_index("item_id").viewers
    assert set(viewers.index) == set(exact.index)
    assert ((viewers - exact).abs() <= 0.05 * exact).mean() >= 0.99

    top = ingest.approx_top_viewed_items(spark, str(tables)).collect()
    counts = sorted(views.item_id.value_counts().items(), key=lambda row: (-row[1], row[0]))
    assert [tuple(r) for r in top] == counts[:100]

    ratings = pd.read_parquet(tables / "video_ratings.parquet", columns=["item_id", "rating"]).dropna(subset=["rating"])
    own = ratings.groupby("item_id").rating.apply(sorted)
    found = ingest.approx_rating_quantiles_per_item(spark, str(tables)).collect()
    assert {r.item_id: r.n for r in found} == own.map(len).to_dict()
    for r in found:
        values = own[r.item_id]
        for share, value in ((0.5, r.q50), (0.9, r.q90)):
            at, off = math.ceil(share * r.n), max(1, 0.01 * r.n)
            assert any(v == value and abs(place - at) <= off for place, v in enumerate(values, 1))
