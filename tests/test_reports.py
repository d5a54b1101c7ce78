"""Reports against the jobs they summarise, and the steps beneath them on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from likewise.functions.hashing import PRIME, hash_coefficients, md5_prefix_int
from likewise.operators import cosine as C
from likewise.operators import minhash as J
from likewise.operators.pair_changes import apply_pair_changes, pair_changes
from likewise.plans import prediction
from tests.helpers import data_root

PAIRS = "id_a long, id_b long, similarity double"


@pytest.fixture
def tables():
    return str(data_root() / "sf0.001")


def test_signatures_hold_for_items_that_span_record_batches(spark):
    sets = {1: range(40), 2: range(3), 3: range(20, 45), 4: [7]}
    inter = spark.createDataFrame([(i, u) for i, us in sets.items() for u in us] + [(None, 5)], "item_id long, user_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = {r.item_id: r.signature for r in J.minhash_signatures(inter, 6).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    x = {u: md5_prefix_int(str(u)) % PRIME for u in range(50)}
    assert got == {i: [min((a * x[u] + b) % PRIME for u in us) for a, b in hash_coefficients(6, 5)]
                   for i, us in sets.items()}


def test_shared_bands_are_the_candidates_of_the_banded_search(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 9, 9]), (3, [1, 2, 9, 4, 5]), (4, [0, 0, 0, 0, 0])]
    signatures = spark.createDataFrame(rows, "item_id long, signature array<long>")
    pairs = spark.createDataFrame([(a, b) for a in range(1, 5) for b in range(a + 1, 5)], "id_a long, id_b long")
    flagged = {(r.id_a, r.id_b) for r in J.flag_shared_bands(pairs, signatures).where("in_band").collect()}
    found = {(r.id_a, r.id_b) for r in J.lsh_candidates(J.lsh_bands(signatures)).collect()}
    assert flagged == found == {(1, 2), (1, 3)}


def test_applying_a_change_log_gives_the_new_pairs_once_and_twice(spark):
    old = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.6), (2, 3, 0.7)], PAIRS)
    new = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.8), (4, 5, 0.9)], PAIRS)
    log = pair_changes(old, new)
    assert sorted(tuple(r) for r in log.collect()) == [
        (1, 3, "changed", 0.6, 0.8), (2, 3, "dropped", 0.7, None), (4, 5, "added", None, 0.9)]
    once = apply_pair_changes(old, log)
    for version in (once, apply_pair_changes(once, log)):
        assert sorted(tuple(r) for r in version.collect()) == sorted(tuple(r) for r in new.collect())


def test_least_gaps_give_the_candidates_of_every_narrower_beam(spark):
    rows = [(i, [(i * 7 >> k) & 1 for k in range(20)]) for i in range(30)]
    signatures = spark.createDataFrame(rows, "item_id long, bits array<int>")
    gaps = {(r.id_a, r.id_b): r.gap for r in C.neighbour_gaps(signatures, 3, 9).collect()}
    for beam in (2, 5, 9):
        want = {(r.id_a, r.id_b) for r in C.sorted_neighbour_candidates(signatures, 3, beam).collect()}
        assert {pair for pair, gap in gaps.items() if gap < beam} == want
