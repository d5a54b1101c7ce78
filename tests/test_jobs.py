"""Batch jobs that write sorted text outputs and return their reports."""

from __future__ import annotations

import os

import pytest
from likewise.plans import ingest, prediction, similarity
from tests.helpers import data_root


def _lines(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def _sorted_by_ids(lines):
    keys = [tuple(int(x) for x in line.split(", ")[:2]) for line in lines]
    return keys == sorted(keys) and len(set(keys)) == len(keys)


def test_similar_pairs_job_writes_sorted_lines(spark, tmp_folder):
    tables = str(data_root() / "sf0.001")
    similarity.run_jaccard_similar_items(spark, tables, f"{tmp_folder}/pairs")
    lines = _lines(spark, f"{tmp_folder}/pairs")
    assert lines and _sorted_by_ids(lines)
    assert len(lines) == similarity.exact_jaccard_pairs(spark, tables).count()


def test_signature_update_is_idempotent_on_replayed_views(spark, tmp_folder):
    tables = str(data_root() / "sf0.001")
    first = similarity.run_update_minhash_signatures(spark, tables, f"{tmp_folder}/v1")
    again = similarity.run_update_minhash_signatures(spark, tables, f"{tmp_folder}/v2", f"{tmp_folder}/v1")
    a = {r.item_id: list(r.signature) for r in first.collect()}
    b = {r.item_id: list(r.signature) for r in again.collect()}
    assert a == b
    assert a == {r.item_id: list(r.signature) for r in similarity.update_minhash_signatures(spark, tables).collect()}


def test_stopped_nightly_refresh_is_finished_by_the_same_call(spark, tmp_folder, monkeypatch):
    tables = str(data_root() / "sf0.001")

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ingest.J, "jaccard_similar_items", stop)
        ingest.run_nightly_similar_items_refresh(spark, tables, tmp_folder, 7)
    # Made up for the test: what a job killed while writing the pairs leaves behind.
    os.makedirs(f"{tmp_folder}/similar_pairs/batch=7/attempt=dead")
    with open(f"{tmp_folder}/similar_pairs/batch=7/attempt=dead/part-0.parquet", "w") as torn:
        torn.write("PAR1")
    ratings = os.listdir(f"{tmp_folder}/ingest/ratings/batch=7")
    want = sorted(map(tuple, ingest.nightly_similar_items_refresh(spark, tables).collect()))
    for _ in range(2):
        got = ingest.run_nightly_similar_items_refresh(spark, tables, tmp_folder, 7)
        assert sorted(map(tuple, got.collect())) == want and want
    assert os.listdir(f"{tmp_folder}/ingest/ratings/batch=7") == ratings and len(ratings) == 1
    assert len(_lines(spark, f"{tmp_folder}/similar_pairs_text/batch=7/*")) == len(want)
