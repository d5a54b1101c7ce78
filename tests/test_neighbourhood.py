"""Pearson weights and neighbourhood predictions on hand-worked rating tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from likewise.functions.stats import fold_estimates, fold_out_of_range
from likewise.operators import matrix as M
from likewise.operators import neighbour_lists
from likewise.operators import neighbourhood as N

R = "user_id long, item_id long, rating double"
# user -> ratings of items 0..6 (None = unrated); user 3 is constant, user 4 overlaps user 0 on 5 items
USERS = {0: [1, 2, 3, 3, 4, 5, None], 1: [1, 2, 3, 3, 4, 5, 5], 2: [5, 4, 3, 3, 2, 1, 4],
         3: [3, 3, 3, 3, 3, 3, 1], 4: [1, 2, 3, 3, 4, None, 2]}


def _user_table(spark):
    rows = [(u, i, float(r)) for u, rs in USERS.items() for i, r in enumerate(rs) if r is not None]
    return spark.createDataFrame(rows, R)


def test_user_weights_skip_constant_and_low_overlap_users(spark):
    cells = M.rating_cells(_user_table(spark))
    w = {(r.user_a, r.user_b): r.weight for r in N.pearson_weights(cells, "user_id", 6).collect()}
    assert w[(0, 1)] == pytest.approx(1.0)
    assert w[(0, 2)] == pytest.approx(-1.0)
    assert (0, 3) not in w and (0, 4) not in w
    assert all(-1.0 <= v <= 1.0 for v in w.values())


@pytest.mark.parametrize("combine,expected", [("weighted", 3.5), ("last", 2.0)])
def test_user_based_prediction_weighted_and_last(spark, combine, expected):
    train = _user_table(spark)
    cells = M.rating_cells(train)
    weights = N.pearson_weights(cells, "user_id", 6)
    targets = spark.createDataFrame([(0, 6, 0.0), (0, 7, 0.0), (9, 0, 0.0)], R)
    pred = {(r.user_id, r.item_id): r.prediction for r in
            N.predict_user_based(cells, M.mean_ratings(train, "user_id"), weights, targets, combine).collect()}
    assert pred[(0, 6)] == pytest.approx(expected)
    assert pred[(0, 7)] == pytest.approx(3.0)   # nobody rated item 7: the user mean
    assert pred[(9, 0)] is None                 # cold user


def test_imputation_copies_only_from_highly_correlated_users(spark):
    cells = M.rating_cells(_user_table(spark))
    weights = N.pearson_weights(cells, "user_id", 6)
    got = [tuple(r) for r in N.impute_from_neighbours(cells, weights, 0.9).collect()]
    assert got == [(0, 6, 5.0, 1, pytest.approx(1.0))]


def test_imputation_prefers_highest_weight_then_lowest_donor(spark):
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 5, 2.0), (2, 5, 4.0), (3, 5, 3.0)], "user_id long, item_id long, r double")
    weights = spark.createDataFrame([(0, 1, 6, 0.95), (0, 2, 6, 0.97), (0, 3, 6, 0.97)],
                                    "user_a long, user_b long, n_common long, weight double")
    got = {(r.user_id, r.item_id): (r.rating, r.donor_id) for r in N.impute_from_neighbours(cells, weights).collect()}
    assert got[(0, 5)] == (4.0, 2)
    assert got[(1, 0)] == (1.0, 0)


ITEMS = {0: [1, 5, None], 1: [2, 4, 5], 2: [4, 2, 2]}


@pytest.mark.parametrize("combine,expected", [("weighted", 1.5), ("last", -0.5)])
def test_item_based_prediction_and_fold(spark, combine, expected):
    rows = [(u, i, float(r)) for i, rs in ITEMS.items() for u, r in enumerate(rs) if r is not None]
    train = spark.createDataFrame(rows, R)
    cells = M.rating_cells(train)
    weights = N.pearson_weights(cells, "item_id", 2)
    w = {(r.item_a, r.item_b): r.weight for r in weights.collect()}
    assert w[(0, 1)] == pytest.approx(1.0) and w[(0, 2)] == pytest.approx(-1.0)
    targets = spark.createDataFrame([(2, 0, 0.0), (2, 9, 0.0)], R)
    pred = {(r.user_id, r.item_id): r.prediction for r in
            N.predict_item_based(cells, M.mean_ratings(train, "item_id"), weights, targets, combine).collect()}
    assert pred[(2, 0)] == pytest.approx(expected)
    assert pred[(2, 9)] is None


def test_weights_do_not_depend_on_partitioning(spark):
    train = _user_table(spark)
    a = sorted(tuple(r) for r in N.pearson_weights(M.rating_cells(train), "user_id", 3).collect())
    b = sorted(tuple(r) for r in N.pearson_weights(M.rating_cells(train.repartition(7)), "user_id", 3).collect())
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert [x[3] for x in a] == pytest.approx([x[3] for x in b])


def test_targets_start_from_the_side_with_fewer_rows(spark, monkeypatch):
    """User 0 has many neighbours and item 1 few raters; user 9 has one neighbour and item 2 many raters."""
    written = []
    monkeypatch.setattr(N, "materialize", lambda df: written.append(df) or df)
    edges = [(0, v, v / 10) for v in range(1, 9)] + [(9, 3, 0.5)]
    cells = [(1, 1, 4.0), (2, 1, 2.0)] + [(v, 2, float(v)) for v in range(1, 9)]
    found = N._neighbour_cells(spark.createDataFrame([(0, 1), (9, 2), (9, 1), (7, 1)], "user_id long, item_id long"),
                               spark.createDataFrame(edges, "user_id long, _nb_id long, weight double"),
                               spark.createDataFrame(cells, "_nb_id long, item_id long, r double"), "user_id", "item_id")
    got = sorted((r.user_id, r.item_id, r._nb_id, r.weight, r.r) for r in found.collect())
    assert got == [(0, 1, 1, 0.1, 4.0), (0, 1, 2, 0.2, 2.0), (9, 2, 3, 0.5, 3.0)]
    assert {(r.user_id, r.item_id): r._by_edges for r in written[0].collect()} == {(0, 1): False, (9, 2): True, (9, 1): True}


def test_neighbours_are_summed_before_predictions_are_used(spark, capsys):
    """A report on several predictions must not hold the neighbours of all of them at once."""
    train = _user_table(spark)
    cells = M.rating_cells(train)
    pred = N.predict_user_based(cells, M.mean_ratings(train, "user_id"), N.pearson_weights(cells, "user_id", 6), train)
    pred.explain()
    assert "weight" not in capsys.readouterr().out and pred.count() == train.count()


@pytest.mark.parametrize("blocks", [None, 7])
def test_recommended_items_equal_scoring_every_item(spark, monkeypatch, capsys, blocks):
    if blocks:
        for name in ("BLOCK_EDGES", "BLOCK_CELLS", "MEETINGS_AT_ONCE"):
            monkeypatch.setattr(neighbour_lists, name, 60)
    rng = random.Random(4)
    table = {u: {i: float(rng.randint(1, 5)) for i in range(25) if rng.random() < 0.4} for u in range(20)} | {20: {3: 4.0}}
    weights = {(a, b): rng.choice([-0.5, 0.0, 0.25, 0.9]) for a in range(21) for b in range(a + 1, 21) if rng.random() < 0.5}
    want = []
    for u, own in table.items():
        sums, mean = {}, sum(own.values()) / len(own)
        for v, theirs in table.items():
            w = weights.get((min(u, v), max(u, v)), 0)
            if w and len(theirs) > 1:
                for i, r in theirs.items():
                    num, den = sums.get(i, (0, 0))
                    sums[i] = num + w * (r - (sum(theirs.values()) - r) / (len(theirs) - 1)), den + abs(w)
        scores = {i: round(mean + num / den, 9) for i, (num, den) in sums.items() if i not in own}
        scores = {i: s - mean / 2 if s > 5 else s + mean / 2 if s < 0 else s for i, s in scores.items()}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:4]
        want += [(u, rank, i, pytest.approx(scores[i])) for rank, i in enumerate(best, 1)]
    train = spark.createDataFrame([(u, i, r) for u, own in table.items() for i, r in own.items()], R)
    edges = spark.createDataFrame([(*pair, w) for pair, w in weights.items()], "user_a long, user_b long, weight double")
    found = N.recommend_user_based(M.rating_cells(train), M.mean_ratings(train, "user_id"), edges, 4, 9)
    assert sorted(tuple(r) for r in found.collect()) == want
    found.explain()
    assert "partial_sum((weight" not in capsys.readouterr().out


def test_folding_arrays_equals_folding_columns(spark):
    rows = [(e, m) for e in (-2.0, -1 / 1024, 0.0, 1 / 1024, 2.123456789499, 5.0, 5.0000000004, 5.1, 7.25) for m in (1.5, 4.1)]
    folded = spark.createDataFrame(rows, "e double, m double").select("e", "m", fold_out_of_range(F.col("e"), F.col("m")).alias("f")).toPandas()
    assert fold_estimates(folded.e.to_numpy(), folded.m.to_numpy()).tolist() == folded.f.tolist()
