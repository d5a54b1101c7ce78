"""The corpus pipeline from end to end, on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SYLLABLES = {"xx": ["ba", "do", "ki", "lu"], "yy": ["mu", "ne", "so", "va"]}


def _write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _id string").write.parquet(f"{folder}/documents.parquet")
    item = [(1, " ".join(["ba"] * 4 + ["do", "kiki", "lulu", "baba", "dodo", "kido", "luba", "doki"]))]
    spark.createDataFrame(item, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return item[0][1]


def test_stages_drop_copies_leaks_and_texts_without_language(spark, tmp_folder):
    rng = random.Random(2)

    def text(lang, n=60):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))
    rows = [(i, text("xx" if i % 2 else "yy"), "xx" if i % 2 else "yy", f"s{i % 3}", "kept") for i in range(90)]
    clean = {r[0] for r in rows}
    long_text = text("xx", 400)
    rows += [(100, long_text, "xx", None, None), (101, long_text.upper(), None, "s1", ""), (102, long_text + " ba", "xx", "s1", "")]
    leaked = "ba ba ba ba do kiki lulu baba dodo kido luba doki"
    rows += [(103, text("xx") + " " + leaked, "xx", "s1", ""), (104, None, "xx", "s2", ""), (105, "", None, None, ""),
             (106, "² 12 !", "yy", "s2", ""), (107, None, None, None, None)]
    rows += rows[:5]
    assert _write(spark, tmp_folder, rows) == leaked
    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_folder)
        assert kept.columns == docs.columns, name
        docs = kept
    # One of the three long copies stays, and every clean document once.
    found = [r.doc_id for r in docs.collect()]
    assert len(found) == len(set(found)) and clean < set(found) and len(set(found) & {100, 101, 102}) == 1 and len(found) == len(clean) + 1
    mix = corpus_pipeline.run(spark, tmp_folder)
    assert {r.doc_id for r in mix.select("doc_id").distinct().collect()} <= set(found) and mix.count() > 60


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)] * 2])
def test_tables_without_texts_give_an_empty_mix(spark, tmp_folder, rows):
    _write(spark, tmp_folder, rows)
    assert corpus_pipeline.run(spark, tmp_folder).count() == 0
