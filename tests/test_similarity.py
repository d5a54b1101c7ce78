"""Set and cosine similarity search against brute force on small hand-built sets."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from likewise.functions.hashing import hash_coefficients, md5_prefix_int, PRIME
from likewise.operators import cosine as C
from likewise.operators import matrix as M
from likewise.operators import minhash as J
from likewise.operators.pairs import member_pairs, top_k_per_group
from likewise.operators import components
from likewise.operators.components import connected_components
from pyspark.sql import functions as F

SETS = {0: {0, 1, 2, 3}, 1: {0, 1, 2, 3}, 2: {0, 1}, 3: {0, 4, 5, 6}, 4: {7}, 5: {0, 1, 8, 9}}


def _inter(spark, sets):
    rows = [(i, u) for i, us in sets.items() for u in us]
    return spark.createDataFrame(rows, "item_id long, user_id long")


def _brute(sets, measure):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        c = len(sets[a] & sets[b])
        if c == 0:
            continue
        s = c / len(sets[a] | sets[b]) if measure == "jaccard" else c / math.sqrt(len(sets[a]) * len(sets[b]))
        out[(a, b)] = s
    return out


def test_coefficients_match_the_published_first_values():
    assert hash_coefficients(1, 5)[0] == (743663807, 1854608218)
    assert md5_prefix_int("0") % PRIME == 1338843269


def test_exact_and_lsh_jaccard_keep_the_boundary(spark):
    inter = _inter(spark, SETS)
    want = {k: v for k, v in _brute(SETS, "jaccard").items() if v >= 0.5}
    exact = {(r.id_a, r.id_b): r.similarity for r in J.exact_jaccard_pairs(inter).collect()}
    lsh = {(r.id_a, r.id_b): r.similarity for r in J.jaccard_similar_items(inter).collect()}
    assert exact == pytest.approx(want)
    assert lsh == pytest.approx(want)
    assert set(want) == {(0, 1), (0, 2), (1, 2), (2, 5)}


def test_cosine_search_matches_brute_force(spark):
    inter = _inter(spark, SETS)
    want = {k: v for k, v in _brute(SETS, "cosine").items() if v >= 0.5}
    got = {(r.id_a, r.id_b): r.similarity for r in C.cosine_similar_items(inter).collect()}
    assert got == pytest.approx(want)
    assert (0, 5) in want and (1, 5) in want


def test_signatures_are_minima_of_the_hash_over_users(spark):
    inter = _inter(spark, SETS)
    sig = {r.item_id: r.signature for r in J.minhash_signatures(inter, 7).collect()}
    coeffs = hash_coefficients(7, 5)
    for item, users in SETS.items():
        xs = [md5_prefix_int(str(u)) % PRIME for u in users]
        assert sig[item] == [min((a * x + b) % PRIME for x in xs) for a, b in coeffs]
    assert sig[0] == sig[1]


def test_repeated_rows_do_not_change_signatures_and_merge_is_idempotent(spark):
    inter = _inter(spark, SETS)
    doubled = inter.unionByName(inter)
    a = {r.item_id: r.signature for r in J.minhash_signatures(inter, 9).collect()}
    b = {r.item_id: r.signature for r in J.minhash_signatures(doubled, 9).collect()}
    assert a == b
    part1 = _inter(spark, {i: {u for u in us if u % 2 == 0} or {99} for i, us in SETS.items()})
    part2 = _inter(spark, {i: {u for u in us if u % 2 == 1} for i, us in SETS.items() if any(u % 2 for u in us)})
    merged = J.merge_signatures(J.minhash_signatures(part1, 9), J.minhash_signatures(part2, 9))
    again = J.merge_signatures(merged, J.minhash_signatures(part2, 9))
    union = J.minhash_signatures(part1.unionByName(part2), 9)
    want = {r.item_id: r.signature for r in union.collect()}
    assert {r.item_id: r.signature for r in merged.collect()} == want
    assert {r.item_id: r.signature for r in again.collect()} == want


def test_merging_sends_signatures_whole(spark, capsys):
    stored, fresh = (spark.createDataFrame(rows, "item_id long, signature array<long>")
                     for rows in ([(1, [5, 2, 9]), (2, [7, 7, 7])], [(1, [4, 3, 9, 8]), (3, [1, 1, 1])]))
    merged = J.merge_signatures(stored, fresh)
    merged.explain()
    assert "Generate" not in capsys.readouterr().out
    assert {r.item_id: r.signature for r in merged.collect()} == {1: [4, 2, 9, 8], 2: [7, 7, 7], 3: [1, 1, 1]}


def test_bands_cut_consecutive_slices_and_keep_a_short_last_band(spark):
    sig = spark.createDataFrame([(1, [10, 11, 12, 13, 14])], "item_id long, signature array<long>")
    got = [(r.band, r.bucket) for r in J.lsh_bands(sig, 2).orderBy("band").collect()]
    assert got == [(0, [10, 11]), (1, [12, 13]), (2, [14])]


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1000])
def test_salted_pairs_equal_a_plain_self_join(spark, block_rows):
    rnd = random.Random(7)
    # one hot key holding a third of the rows, plus small keys
    rows = [(0, m) for m in range(30)] + [(k, rnd.randrange(50)) for k in range(1, 20) for _ in range(3)]
    df = spark.createDataFrame(sorted(set(rows)), "k long, m long")
    got = sorted(tuple(r) for r in member_pairs(df, "k", "m", block_rows=block_rows).collect())
    by_key = {}
    for k, m in set(rows):
        by_key.setdefault(k, set()).add(m)
    want = sorted((k, a, b) for k, ms in by_key.items() for a, b in itertools.combinations(sorted(ms), 2))
    assert got == want


def test_salted_pairs_carry_values_to_the_right_side(spark):
    df = spark.createDataFrame([(0, 5, 1.0), (0, 3, 2.0), (0, 9, 3.0)], "k long, m long, r double")
    got = sorted(tuple(r) for r in member_pairs(df, "k", "m", ("r",), block_rows=1).collect())
    assert got == [(0, 3, 5, 2.0, 1.0), (0, 3, 9, 2.0, 3.0), (0, 5, 9, 1.0, 3.0)]


def test_top_k_with_spreading_matches_a_sort(spark):
    rnd = random.Random(3)
    rows = [(g, o, float(rnd.randrange(5))) for g in range(3) for o in range(40)]
    df = spark.createDataFrame(rows, "g long, o long, s double")
    got = top_k_per_group(df, "g", [F.col("s").desc(), F.col("o")], 4, spread_by="o", spread_buckets=5)
    got = sorted((r.g, r["rank"], r.o) for r in got.collect())
    want = []
    for g in range(3):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_connected_components_label_by_smallest_member(spark):
    edges = spark.createDataFrame([(5, 6), (6, 7), (7, 8), (1, 9), (9, 2), (3, 3)], "id_a long, id_b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {5: 5, 6: 5, 7: 5, 8: 5, 1: 1, 9: 1, 2: 1}


def test_item_vectors_and_rater_sets_ignore_repeats(spark):
    inter = _inter(spark, {1: {3, 2}}).unionByName(_inter(spark, {1: {2}}))
    vec = M.item_vectors(M.interactions(inter)).collect()[0]
    assert [(e["index"], e["value"]) for e in vec["entries"]] == [(2, 1.0), (3, 1.0)]
    assert vec["norm"] == pytest.approx(math.sqrt(2))
    sets = M.item_user_sets(M.interactions(inter)).collect()[0]
    assert (sets["users"], sets["n_users"]) == ([2, 3], 2)


def test_cosine_recall_report_counts_every_exact_pair(spark):
    from likewise.plans import similarity as sim
    from tests.helpers import data_root
    tables = str(data_root() / "sf0.001")
    report = {r.method: r for r in sim.cosine_search_recall_report(spark, tables).collect()}
    n_exact = sim.exact_cosine_pairs(spark, tables).count()
    assert set(report) == {"minhash", "hyperplane"}
    for r in report.values():
        assert r.n_true == n_exact and r.n_found <= r.n_candidates and 0.0 <= r.recall <= 1.0
    assert report["minhash"].recall == 1.0


def _plans_written(monkeypatch, module):
    """Makes ``module`` print the plan of each table that it writes."""
    write = module.materialize
    monkeypatch.setattr(module, "materialize", lambda df: (df.explain(), write(df))[1])


def test_components_send_no_table_through_the_driver(spark, monkeypatch, capsys):
    _plans_written(monkeypatch, components)
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "id_a long, id_b long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
