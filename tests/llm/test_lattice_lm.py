"""The lattice language model against sums over all segmentations, on texts made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from likewise.llm import lattice_lm
from likewise.llm.lattice_lm import PieceLattice
from likewise.llm.pieces import WORD_START

SCORES = {WORD_START + "a": -1.0, WORD_START: -2.0, "a": -1.5, "b": -1.7, "ab": -2.0, "ba": -2.2, "bab": -4.0}
STOP = -1.0


def _segmentations(text):
    """Every way to cut ``text`` into pieces."""
    if not text:
        return [[]]
    return [[*before, text[i:]] for i in range(len(text)) if text[i:] in SCORES for before in _segmentations(text[:i])]


def _lattice(*factors):
    """A lattice with the made-up scores, once for each factor."""
    return PieceLattice(list(SCORES), np.outer([*SCORES.values(), STOP], factors))


def test_forward_sums_all_segmentations():
    @cache
    def total(text, factor):
        return 1.0 if not text else sum(total(text[:i], factor) * math.exp(factor * SCORES[text[i:]])
                                        for i in range(len(text)) if text[i:] in SCORES)
    words = ["a", "ab", "babab", "", "aabba" * 9]
    got = _lattice(1, 2).log_probabilities(words)
    assert got == pytest.approx(np.array([[math.log(total(WORD_START + w, f)) + f * STOP for f in (1, 2)] for w in words]))
    assert np.isfinite(_lattice(1).log_probabilities(["ab" * 5000, "é"])).all()
    assert _lattice(1).log_probabilities([]).shape == (0, 1)


def test_expected_pieces_weight_all_segmentations():
    words, times = ["babab", "a", "aab"], np.array([[1.0, 0.0], [2.0, 1.0], [0.0, 3.0]])
    want = np.zeros((len(SCORES) + 1, 2))
    for word, row in zip(words, times):
        for s, factor in enumerate((1, 2)):
            ways = _segmentations(WORD_START + word)
            weights = np.array([math.exp(factor * sum(SCORES[p] for p in way)) for way in ways])
            for way, weight in zip(ways, weights / weights.sum()):
                for piece in way:
                    want[list(SCORES).index(piece), s] += row[s] * weight
            want[-1, s] += row[s]
    assert _lattice(1, 2).expected_pieces(words, times) == pytest.approx(want)


def test_documents_get_base_and_model_scores(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "load_scores", lambda path: SCORES)
    texts = ["a ab a", "ab AB ba", "a\u00a0b ab", "a zz bab", None, "", "ba " * 500]
    docs = spark.createDataFrame([(i, t, "xy"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i in (0, 1, 2, 4) for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    train = F.col("doc_id").isin(0, 1, 2, 4)
    for frequent in (2, 100):
        rows = {r.doc_id: r for r in lattice_lm.score_documents(docs, train, "unused", frequent_words=frequent).collect()}
        for i, words in enumerate(tokens):
            base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
            assert rows[i].base_score == pytest.approx(base)
            assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
            assert rows[i].score < 0 and math.isfinite(rows[i].score)
    same = docs.withColumn("doc_id", F.when(F.col("doc_id") < 3, 7))
    again = lattice_lm.score_documents(same, F.lit(True), "unused", max_groups=1).collect()
    assert sorted((r.n_tokens, r.doc_id == 7) for r in again) == sorted((len(w), i < 3) for i, w in enumerate(tokens))
    assert lattice_lm.score_documents(docs.where("doc_id < 0"), F.lit(True), "unused").count() == 0
