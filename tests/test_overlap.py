"""The overlap join against comparing every pair of members."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from likewise.operators import overlap
from likewise.operators.cosine import exact_cosine_pairs
from likewise.operators.minhash import exact_jaccard_pairs
from likewise.operators.overlap import packed_rows, pairs_sharing

SUMS = ("n_common", "sx", "sy", "sxx", "syy", "sxy")


def _ratings(seed, members=60, keys=40):
    """Random ratings in which a few keys are known to nearly everybody and some members copy others."""
    rng = random.Random(seed)
    table = {m: {k: rng.randint(1, 5) for k in range(keys) if rng.random() < (0.9 if k < 6 else 0.15)} for m in range(members)}
    for _ in range(members // 3):
        m, other = rng.sample(range(members), 2)
        table[m].update({k: rng.randint(1, 5) for k in table[other] if rng.random() < 0.8})
    return table


@pytest.mark.parametrize("seed, direct", [(1, 0), (2, 0), (1, 10**9)])
@pytest.mark.parametrize("need", [1, 6, "half"])
def test_pairs_with_enough_common_keys_get_complete_sums(spark, seed, direct, need):
    table = _ratings(seed)
    rows = spark.createDataFrame([(k, m, float(r)) for m, row in table.items() for k, r in row.items()], "key long, member long, r double")
    goal = {m: -(-len(row) // 2) if need == "half" else need for m, row in table.items()}
    want = {}
    for a, b in combinations(sorted(table), 2):
        both = [(table[a][k], table[b][k]) for k in table[a].keys() & table[b].keys()]
        if both and len(both) >= max(goal[a], goal[b]):
            want[a, b] = (len(both), *map(sum, zip(*[(x, y, x * x, y * y, x * y) for x, y in both])))
    found = pairs_sharing(rows, "key", "member", (lambda n: F.ceil(n / 2)) if need == "half" else (lambda n: F.lit(need)), direct_pairs=direct)
    got = {(r.id_a, r.id_b): tuple(r[s] for s in SUMS) for r in found.collect()}
    assert {pair: sums for pair, sums in got.items() if sums[0] >= max(goal[m] for m in pair)} == want and want


def test_pairs_are_summed_where_they_are_found(spark, capsys):
    rows = spark.createDataFrame([(k, m, 1.0) for m in range(9) for k in range(9)], "key long, member long, r double")
    pairs = pairs_sharing(rows, "key", "member", lambda n: F.lit(6), direct_pairs=0)
    pairs.explain()
    assert "hashpartitioning(id_a" not in capsys.readouterr().out and pairs.count() == 36


def test_rows_travel_as_small_numbers_with_equal_values_side_by_side(spark):
    big = 1 << 40
    rows = [(big + k, m, float(1 + (k + m) % 2), 4 - k, 4) for k in range(4) for m in range(4 - k)]
    base = spark.createDataFrame(rows, "key long, member long, r double, _popularity long, _n long").selectExpr("*", "1L _need", "true _chosen")
    packed = packed_rows(base, "key", "member")
    assert dict(packed.dtypes)["_keys"] == "array<int>"
    got = {r["_member"]: (r["_values"], r["_keys"]) for r in packed.collect()}
    assert got == {0: ([1, 1, 2, 2], [1, 3, 2, 4]), 1: ([1, 2, 2], [2, 1, 3]), 2: ([1, 2], [1, 2]), 3: ([2], [1])}


def test_pairs_among_some_members(spark):
    rows = spark.createDataFrame([(k, m, float(r)) for m, row in _ratings(3).items() for k, r in row.items()], "key long, member long, r double")
    some = spark.createDataFrame([(3,), (40,), (40,), (999,)], "member long")
    every, got = ({tuple(r) for r in pairs_sharing(rows, "key", "member", lambda n: F.lit(6), direct_pairs=0, among=among).collect()}
                  for among in (None, some))
    assert got == {r for r in every if {3, 40} & set(r[:2])} and got


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_sets_equal_comparing_all_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(overlap.pairs_sharing, "__defaults__", (("id_a", "id_b"), 0))
    table = {m: set(row) for m, row in _ratings(5).items()} | {100: {1, 2}, 101: {1, 2}, 102: {39}}
    inter = spark.createDataFrame([(m, k) for m, row in table.items() for k in row], "item_id long, user_id long")
    for search, similarity in ((exact_jaccard_pairs, lambda a, b: len(a & b) / len(a | b)),
                               (exact_cosine_pairs, lambda a, b: len(a & b) / (len(a) * len(b)) ** 0.5)):
        want = {(a, b): pytest.approx(similarity(table[a], table[b])) for a, b in combinations(sorted(table), 2)
                if similarity(table[a], table[b]) >= threshold}
        assert {(r.id_a, r.id_b): r.similarity for r in search(inter, threshold).collect()} == want and want
