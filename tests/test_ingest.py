"""Rating-line parsing, CSV readers and writers, latest-rating merge and view de-duplication."""

from __future__ import annotations

import datetime as dt

from likewise.operators import activity as V

# Delivered lines made up for the test, one per class and failure reason.
LINES = [
    ("﻿userID,productID,rating,timestamp", "header"),
    ("userID,productID,rating,timestamp,reviewLength", "header"),
    ("", "blank"),
    ("   \r", "blank"),
    ("1,2,4,1719793021", "valid"),
    (" 007 , +3 , 4.5 ,  1719793021 \r", "valid"),
    ("1,2,3.0", "valid"),
    ('1,2,3,abc,"quoted, text"', "valid"),
    ("1,2", "rejected:missing_field"),
    ("x1,2,3", "rejected:bad_user_id"),
    ("99999999999999999999,2,3", "rejected:bad_user_id"),
    ("1,,3", "rejected:bad_item_id"),
    ("1,2,NaN", "rejected:bad_rating"),
    ("1,2,four", "rejected:bad_rating"),
    ("1,2,1e3", "rejected:bad_rating"),
    ("1,2,3..5", "rejected:bad_rating"),
    ("1,2,n/a", "rejected:bad_rating"),
    ("1,2," + "9" * 400, "rejected:bad_rating"),
    ("1,2,3,-9223372036854775808", "valid"),
]


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_dedupe_keeps_the_earliest_copy(spark):
    rows = [(1, 10, 20, _ts("2024-01-01 10:00"), _ts("2024-01-01 11:00"), 30, "tv"),
            (1, 10, 20, _ts("2024-01-01 10:00"), _ts("2024-01-01 10:30"), 30, "tv"),
            (2, 11, 21, None, _ts("2024-01-02 00:00"), None, None)]
    views = spark.createDataFrame(rows, "view_id long, user_id long, item_id long, started_at timestamp, "
                                        "received_at timestamp, watch_seconds int, device string")
    got = {r.view_id: r.received_at for r in V.dedupe_views(views).collect()}
    assert got == {1: _ts("2024-01-01 10:30"), 2: _ts("2024-01-02 00:00")}


def test_sketches_stay_within_their_bounds(spark):
    rows = [(i % 7, u) for i in range(7) for u in range(200 * (i + 1))]
    views = spark.createDataFrame(rows, "item_id long, user_id long")
    est = {r.item_id: r.viewers for r in V.approx_distinct_per_item(views).collect()}
    for i in range(7):
        assert abs(est[i] - 200 * (i + 1)) <= 0.05 * 200 * (i + 1)
    top = [r.item_id for r in V.top_viewed_items(views, 3).collect()]
    assert top == [6, 5, 4]
    ratings = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 5, 5, 5, 5, 5)] + [(2, None)],
                                    "item_id long, rating double")
    q = {r.item_id: (r.n, r.q50, r.q90) for r in V.approx_quantiles_per_item(ratings).collect()}
    assert q == {1: (10, 5.0, 5.0)}
