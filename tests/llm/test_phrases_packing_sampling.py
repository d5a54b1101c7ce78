"""Collocations, packing and target sampling against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likewise.llm import collocations, importance_sampling, packing

ODD_TEXTS = [None, "", " \t\n", "one", "One.", "é É", "a " * 3000, "x" * 5000, "a,b;c a b", ".. , .", "<|endoftext|> end"]
SCHEMA = "doc_id long, text string, lang string, row string, rank string, a string, length string"


def _docs(spark, texts, langs=("en", None)):
    """Documents with columns whose names the operators use inside."""
    rows = [(i, t, langs[i % len(langs)], "r", "k", "a", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _phrase_rows(texts, langs, max_words, min_count, percent, top):
    counts, sizes = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        lowered = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = set()
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= min_count]
        kept = []
        for p in found:
            if any(len(q) > len(p) and 100 * f[q] >= percent * f[p] and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q in found):
                continue
            cuts = [(1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return rows


@pytest.mark.parametrize("max_words, tile, top", [(3, 1024, 2000), (4, 4, 25), (2, 2, 2000)])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, max_words, tile, top):
    rng = random.Random(max_words)
    common = ["the", "of", "new", "york", "city", "é", "naïve", "x-1"]
    texts = ["".join(rng.choice(common) + rng.choice([" ", " ", " ", "  ", ", ", ".", "\n", "\t"]) for _ in range(rng.randint(1, 200)))
             for _ in range(60)]
    texts = [t.replace("new york", "New York City") for t in texts] + ODD_TEXTS
    monkeypatch.setattr(collocations, "TILE", tile)
    got = collocations.collocations(_docs(spark, texts), max_words, 3, 50, top)
    want = _phrase_rows(texts, ("en", None), max_words, 3, 50, top)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    monkeypatch.setattr(collocations, "SEGMENT_BYTES", 10)
    words = [w for part in collocations._cut([b"One two three four five. six", b"seven, eight nine ten eleven twelve"]) for w in part]
    assert b" ".join(words) == b"one two three four five . six . seven . eight nine ten eleven twelve"


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(1)
    rows = [(a, a + rng.randrange(10**6), a + rng.randrange(10**14)) for a in (rng.randrange(1, 9 * 10**14) for _ in range(200))]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", collocations.phrase_score("a", "l", "r").alias("s"))
    assert all(r.s == 1000000 * r.a * r.a // (r.l * r.r) for r in found.collect())


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(3)
    left, right = (np.minimum(rng.zipf(1.3, 5000), 3000) - 1 for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for tile in (2, 16, 1024):
        monkeypatch.setattr(collocations, "TILE", tile)
        keys, counts = collocations.count_pairs(left, right)
        assert (np.diff(keys) > 0).all()
        assert dict(zip(zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist()), counts.tolist())) == want


def _token_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.DEFAULT_FILE))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


@pytest.mark.parametrize("max_tokens, group_pieces", [(64, 7), (1024, 100_000)])
def test_packed_pieces_make_up_every_document_and_gapless_sequences(spark, monkeypatch, max_tokens, group_pieces):
    rng = random.Random(9)
    alphabet = ["word", "Word's", "two  spaces", "\n\n x", "né", "12", " y", "漢字", " ", "\t", "...", "a_b", " z", "\x1c q", "🙂"]
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(80)] + ODD_TEXTS
    monkeypatch.setattr(packing, "GROUP_PIECES", group_pieces)
    rows = packing.pack_documents(_docs(spark, texts), max_tokens).collect()
    ids = _token_ids(texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.length == len(part) and r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, whole in enumerate(ids):
        assert _end_of_tiling(pieces[i]) == len(whole)
    ends = [_end_of_tiling(parts) for parts in sequences.values()]
    assert max(ends) <= max_tokens and len(ends) <= 1.1 * sum(ends) / max_tokens + 1


def _end_of_tiling(parts):
    """Where the parts end, which must follow each other from 0 without gaps or overlaps."""
    at = 0
    for start, length in sorted(parts):
        assert start == at
        at += length
    return at


def test_patterns_hold_every_length_as_often_as_it_occurs():
    rng = random.Random(4)
    for limit in (1, 10, 100):
        histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, limit + 1), (limit + 1) // 2)}
        found = Counter()
        for pattern, packs in packing.packing_patterns(histogram, limit):
            assert packs > 0 and sum(length * times for length, times in pattern) <= limit
            for length, times in pattern:
                found[length] += times * packs
        assert found == histogram


@pytest.mark.parametrize("max_words", [1, 2, 3])
def test_documents_are_drawn_by_weight_and_noise(spark, max_words):
    rng = random.Random(max_words)
    texts = [" ".join(rng.choices(["Cat", "dog!", "x_y", "naïve", "42", "the", "end."], k=rng.randint(1, 60))) for _ in range(150)] + ODD_TEXTS
    target = ["the cat, the end", "naïve 42", None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    source, wanted = (Counter(b for t in side for b in features(t)[1]) for side in (texts, target))
    s, t = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((source[b] + 1) * (t + 50)))) for b in range(50)]
    want, scores = {}, []
    for i, text in enumerate(texts):
        n_words, found = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(found), weight, score, None]
        if n_words >= 20:
            scores.append((-score, i))
    for rank, (_, i) in enumerate(sorted(scores)[:30 * len(scores) // 100], 1):
        want[i][3] = rank
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sampling.draw_like_target(_docs(spark, texts), table, percent=30, max_words=max_words, buckets=50)
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == want and sum(v[3] is not None for v in want.values()) > 10


def test_empty_tables_and_repeated_rows(spark):
    docs = _docs(spark, ["a b c " * 30, "d e"])
    none = docs.where("doc_id < 0")
    twice = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert collocations.collocations(none).count() == 0
    assert packing.pack_documents(none).count() == 0 and packing.pack_documents(twice, 64).agg(F.sum("length")).first()[0] == 3 * (90 + 1 + 1 + 2 + 1)
    assert importance_sampling.draw_like_target(none, none).count() == 0
    assert importance_sampling.draw_like_target(twice, none, percent=100).where("rank is not null").count() == 3
    assert {r.a for r in collocations.collocations(twice.withColumn("lang", F.lit("en"))).collect()} == {90, 87}
