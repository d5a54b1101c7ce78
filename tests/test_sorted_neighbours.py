"""The permute-and-sort search against sorting all items in every bit order."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from likewise.operators import cosine as C


@pytest.mark.parametrize("stretch", [8, 4096])
def test_near_pairs_equal_sorting_all_items(spark, monkeypatch, stretch):
    monkeypatch.setattr(C, "STRETCH", stretch)
    rng = random.Random(4)
    items = {i * 10**10: [rng.random() < 0.3 for _ in range(6)] for i in rng.sample(range(500), 60)}
    signatures = spark.createDataFrame([(i, [int(b) for b in bits]) for i, bits in items.items()], "item_id long, bits array<int>")
    gaps = {}
    for order in C.bit_permutations(6, 5):
        place = {i: n for n, i in enumerate(sorted(items, key=lambda i: ([items[i][k] for k in order], i)))}
        for a, b in combinations(sorted(items), 2):
            gaps.setdefault((a, b), []).append(abs(place[a] - place[b]))
    want = {pair: sum(g < 7 for g in all_gaps) for pair, all_gaps in gaps.items() if min(all_gaps) < 7}
    found = C.sorted_neighbour_candidates(signatures, 5, 7, bits=6).collect()
    assert {(r.id_a, r.id_b): r.n_perms for r in found} == want and len(found) == len(want)
    least = {(r.id_a, r.id_b): r.gap for r in C.neighbour_gaps(signatures, 5, 7, bits=6).collect()}
    assert least == {pair: min(gaps[pair]) for pair in want}
    pairs = spark.createDataFrame(list(gaps), "id_a long, id_b long")
    looked_up = {(r.id_a, r.id_b): r.gap for r in C.gaps_of_pairs(pairs, C.sorted_positions(signatures, 6, 5)).collect()}
    assert looked_up == {pair: min(all_gaps) for pair, all_gaps in gaps.items()}


def test_pairs_are_counted_where_they_are_found(spark, capsys):
    signatures = spark.createDataFrame([(i, [i & 1, i >> 1 & 1]) for i in range(9)], "item_id long, bits array<int>")
    C.sorted_neighbour_candidates(signatures, 2, 3, bits=2).explain()
    assert "hashpartitioning(id_a" not in capsys.readouterr().out
