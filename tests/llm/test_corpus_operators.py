"""The corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from likewise.llm import containment, exact_dedup, host_reputation, language_crf, mixture, simhash
from likewise.llm import sparse_suffixes, suffix_trees, token_counts, word_hashes
from likewise.llm.token_counts import PieceTrie

SCHEMA = ("doc_id long, text string, lang string, source string, tokens string, starts string, words string, _id string, "
          "_sha string, _found string, _share string, found_id string, kept_id string, identified_id string, id_key string")
ODD_TEXTS = [None, "", " \t\n", "one", "One", "é", "a " * 3000, "x" * 5000]


def _docs(spark, texts, langs=None, sources=None):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), (sources or {}).get(i), *"tswxxxxxxxx")
                                  for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _passages(seed=3, n=40, words=60):
    """Texts of random words, some of which copy passages of others."""
    rng = random.Random(seed)
    texts = [[rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(rng.randint(1, 3 * words))] for _ in range(n)]
    for _ in range(n):
        a, b = rng.sample(texts, 2)
        start = rng.randrange(len(a))
        at = rng.randrange(len(b) + 1)
        b[at:at] = a[start:start + rng.randint(5, 2 * words)]
    return [" ".join(t) for t in texts] + ODD_TEXTS


def _windows(texts, size):
    """Per text and start: the smallest text number that has the same window."""
    first = {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for s in range(len(words) - size + 1):
            first.setdefault(tuple(words[s:s + size]), i)
    return split, {(i, s): first[tuple(w[s:s + size])] for i, w in enumerate(split) for s in range(len(w) - size + 1)}


@pytest.mark.parametrize("group_suffixes", [1_000_000, 300, 1])
def test_repeats_are_removed_as_by_comparing_all_windows(spark, group_suffixes):
    texts = _passages()
    split, windows = _windows(texts, 13)
    want = {}
    for i, words in enumerate(split):
        gone = {s + k for s in range(len(words)) if windows.get((i, s), i) < i for k in range(13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in suffix_trees.remove_repeats(_docs(spark, texts), 13, group_suffixes).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_packed_places_come_back():
    """Ids of 0 at first, negative ones, and a repeated document, whose places begin anew."""
    docs = np.array([0, 0, 0, 3, 3, 9, 2**62, 2**62])
    starts = np.array([0, 70000, 4, 5, 6, 1, 0, 2**31 - 1])
    for d in (docs, docs - 9, docs + 1):
        assert all((a == b).all() for a, b in zip(suffix_trees.unpack_places(*suffix_trees.pack_places(d, starts)), (d, starts)))


def test_shared_passages_are_the_runs_of_repeated_windows(spark):
    texts = _passages(seed=5)
    _, windows = _windows(texts, 50)
    want = sorted((i, s) for (i, s), first in windows.items() if first < i)
    rows = sparse_suffixes.shared_passages(_docs(spark, texts)).collect()
    got = sorted((r.doc_id, s) for r in rows for s in range(r.start, r.start + r.n_words - 49))
    assert got == want and want
    assert all(r.first_doc_id == windows[r.doc_id, r.start] for r in rows)


def test_exact_duplicates_group_equal_lower_cased_texts(spark):
    texts = ["Same text", "same TEXT", "same text ", "É", "é", *ODD_TEXTS]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    docs = _docs(spark, texts)
    for keep, choose in (("largest", max), ("smallest", min)):
        want = {i: (choose(g), len(g), i == choose(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
        got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs, keep).collect()}
        assert got == want
        kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs), keep)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(choose(g) for g in groups.values())
        assert kept.columns == docs.columns


def _simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("cell_rows", [1000, 4])
def test_simhash_links_are_all_pairs_within_three_bits(spark, cell_rows):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(3):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(p)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long")
    links = simhash.connected_components(simhash.close_links(nodes, 3, cell_rows)).collect()
    got = {r.node: r.component for r in links}
    assert [got.get(i, i) for i in range(len(prints))] == group


def test_near_duplicates_carry_fingerprints_and_smallest_ids(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base.upper(), base + " more", "unlike anything", *ODD_TEXTS]
    docs = _docs(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{_simhash(t):016x}" for i, t in enumerate(texts)}
    assert rows[1].component_id == 0 and rows[5].component_id == rows[4].component_id == 4
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows.values()})


def test_near_copies_are_dropped_without_a_broadcast(spark, capsys):
    simhash.drop_near_duplicates(_docs(spark, ["one text", "one text", "another"])).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_contained_items_equal_exact_containment(spark, broadcast_rows):
    texts = _passages(seed=7)
    rng = random.Random(1)
    items = [" ".join((t or "").split()[s:s + rng.randint(1, 30)]) for t in texts[:30] for s in (3,)] + [None, "", "absent words only here now"]
    items = [t and t.replace("ak", "zz", 1) for t in items]

    def shingles(t, size):
        w = (t or "").lower().split()
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
    want = set()
    for j, q in enumerate(items):
        size = min(5, len((q or "").split()))
        runs = shingles(q, size)
        want |= {(i, j) for i, t in enumerate(texts) if runs and len(runs & shingles(t, size)) / len(runs) >= 0.8}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = _docs(spark, texts)
    got = containment.contained_items(docs, table, broadcast_rows=broadcast_rows)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and want
    if broadcast_rows:
        clean = {r.doc_id for r in containment.drop_contaminated(docs, table).collect()}
        assert clean == set(range(len(texts))) - {i for i, _ in want}


def test_url_rules_and_host_reputation(spark):
    urls = ["http://a.example.com/en/1", "http://WWW.example.com/en/1", "https://x.net/es/1?q", "http://x.net/", None, "no url",
            "http://com", "ftp://a.b/c://d/e#f", *["http://bad.org/1"] * 40, *["http://good.org/1"] * 40]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 48)) for i in range(8, 88)], "page_id long, bad int")
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, labels, rules).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("x.net", "/es/1", "net/es/", "block") and got[3][2] is None
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[6][:3] == ("com", "", None)
    assert got[7][:2] == ("a.b", "/c://d/e")
    assert got[8][3] == "block" and got[50][3] == "allow" and len(got) == len(urls)


def test_a_host_with_very_many_pages_leaves_the_others_judged(spark):
    """Made-up counts: 1,000 hosts with 60 pages each, a tenth of them wholly bad, and one with a third of all pages."""
    host = F.when(F.col("id") < 60_000, F.concat(F.lit("h"), (F.col("id") % 1000).cast("string"))).otherwise("hot")
    bad = F.when(F.col("id") < 60_000, F.col("id") % 10 == 0).otherwise(F.col("id") % 10 == 1).cast("int")
    pages = spark.range(90_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), host, F.lit(".site.org/")).alias("url"),
                                       bad.alias("bad"))
    verdicts = host_reputation.judge_urls(pages, pages.select("page_id", "bad"), [])
    blocked = {r.host for r in verdicts.where("verdict = 'block'").select("host").distinct().collect()}
    assert blocked == {f"h{i}.site.org" for i in range(0, 1000, 10)}


def test_crf_labels_languages_and_texts_without_letters(spark):
    rng = random.Random(4)
    syllables = {"xx": ["ba", "do", "ki"], "yy": ["mu", "ne", "so"]}
    texts, langs = [], {}
    for i in range(120):
        lang = "xx" if i % 2 else "yy"
        texts.append(" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)))
        langs[i] = lang if i < 100 else None
    texts += [None, "", "12 34 !", "² ½", "①"]
    docs = _docs(spark, texts, langs)
    rows = {r.doc_id: r for r in language_crf.identify_languages(docs, F.col("doc_id") < 80).collect()}
    assert all(rows[i].lang_pred == ("xx" if i % 2 else "yy") and rows[i].score > 0.9 for i in range(120))
    assert [(rows[i].lang_pred, rows[i].score) for i in range(120, 125)] == [("und", 0.0)] * 5
    assert {r.lang_pred for r in language_crf.identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert language_crf.keep_identified(docs, F.col("doc_id") < 80).count() == 120


def test_rare_languages_are_learned(spark):
    """Words made up of each language's own syllables; one text in 100 is in the rare language."""
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices(["mu", "ne", "so"] if i % 100 == 7 else ["ba", "do", "ki"], k=3)) for _ in range(30))
             for i in range(600)]
    docs = _docs(spark, texts, {i: "rare" if i % 100 == 7 else "common" for i in range(600)})
    found = language_crf.identify_languages(docs, F.lit(True), sample_passages=20).where("lang_pred = 'rare'")
    assert {r.doc_id for r in found.collect()} == set(range(7, 600, 100))


def test_long_runs_of_letters_are_read_whole():
    """Made-up clauses without spaces that differ only in their middle."""
    clause = {lang: "ba" * 30 + middle * 20 + "do" * 10 for lang, middle in (("xx", "ki"), ("yy", "mu"))}
    model = language_crf.fit_crf([(clause[lang], lang) for lang in ("xx", "yy") * 20], spliced=1)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["ba" * 32 + "ki" * 15 + "do" * 12, "ba" * 32 + "mu" * 15 + "do" * 12]})
    found = next(language_crf.label_texts(model, iter([batch])))
    assert found.column("lang_pred").to_pylist() == ["xx", "yy"] and min(found.column("score").to_pylist()) > 0.6


def test_clean_texts_in_several_known_languages_are_kept(spark):
    """Words made up of each language's own syllables; the last text has a third of its words in each language."""
    rng = random.Random(5)
    syllables = [["ba", "do", "ki"], ["mu", "ne", "so"], ["vi", "ra", "te"]]

    def words(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    texts = [words(i % 3, 30) for i in range(120)] + [" ".join(words(k, 20) for k in range(3))]
    docs = _docs(spark, texts, {i: f"l{i % 3}" for i in range(120)})
    mixed = language_crf.identify_languages(docs, F.lit(True)).where("doc_id = 120").first()
    assert mixed.score < 0.5 and mixed.certainty > 0.9
    assert language_crf.keep_identified(docs, F.lit(True)).count() == 121


def test_mixture_meets_quotas_with_whole_passes_and_blocks(spark):
    sizes = {"big": 300, "mid": 60, "small": 10, None: 5}
    owner = {i: s for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))}
    docs = _docs(spark, ["w " * (1 + i % 7) for i in owner], sources=owner).unionByName(_docs(spark, ["", None]))
    tokens = Counter()
    for i, s in owner.items():
        tokens[s] += 1 + i % 7
    rows = mixture.mix_sources(docs, target_entropy=0.9, max_passes=5.0, block_tokens=50).collect()
    drawn = Counter()
    for r in rows:
        drawn[r.source] += r.n_tokens
    total = sum(tokens.values())
    assert abs(sum(drawn.values()) - total) <= 7 * len(sizes)
    assert all(drawn[s] <= 5 * n + 7 for s, n in tokens.items()) and drawn["big"] < tokens["big"]
    reads = Counter((r.doc_id, r["pass"]) for r in rows)
    assert max(reads.values()) == 1
    for s in sizes:
        full = Counter(r["pass"] for r in rows if r.source == s)
        assert all(full[p] == sizes[s] for p in list(full) if p < max(full))


def test_source_weights_reach_the_target_entropy(spark):
    table = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("none", 0)], "source string, tokens long")
    w = {r.source: r.weight for r in mixture.source_weights(table, target_entropy=0.8, max_passes=1000.0).collect()}
    assert w["none"] == 0 and sum(w.values()) == pytest.approx(1)
    assert -sum(x * math.log(x) for x in w.values() if x) == pytest.approx(0.8 * math.log(3), abs=1e-6)
    w = {r.source: r.weight for r in mixture.source_weights(table, target_entropy=1.0, max_passes=2.0).collect()}
    assert max(w[r.source] / (r.tokens / 1000) for r in table.collect() if r.tokens) == pytest.approx(2.0, abs=1e-5)


def test_trie_finds_the_best_segmentation_of_every_word():
    rng = random.Random(6)
    scores = {"".join(rng.choices("ab", k=rng.randint(1, 4))): -rng.uniform(1, 9) for _ in range(14)} | {"a": -9.0, "b": -9.5}
    trie = PieceTrie(scores)

    def best(word):
        if not word:
            return 0.0, 0
        found = [(best(word[:i])[0] + scores[word[i:]], best(word[:i])[1] + 1) for i in range(len(word)) if word[i:] in scores]
        return max(found, key=lambda x: x[0])
    for _ in range(60):
        word = "".join(rng.choices("ab", k=rng.randint(1, 8)))
        assert trie.count(word) == best(word)[1]
    assert trie.count("aé") == 3


def test_items_of_a_thousand_words_are_found(spark):
    rng = random.Random(3)
    items = [" ".join(f"w{rng.randrange(5000)}" for _ in range(1000)) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = _docs(spark, ["before " + t + " after" for t in items] + [t[:3000] for t in items])
    assert {(r.doc_id, r.item_id) for r in containment.contained_items(docs, table).collect()} == {(i, i) for i in range(20)}


def test_word_hashes_tell_long_and_similar_words_apart():
    """Made-up words: Thue-Morse strings, which defeat plain polynomial hashes, near copies, and one of 3 MB."""
    a, b = "a", "b"
    for _ in range(12):
        a, b = a + b, b + a
    words = [a, b, "x" * 8, "x" * 7, "x" * 9, "x" * 255 + "y", "x" * 256, "x" * 257, "z" * 3_000_000, "z" * 2_999_999, "é", "è"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [w.encode() for w in (" ".join(words), "", " ".join(reversed(words)))]})
    found = word_hashes.WordBatch(batch).words
    assert len(set(found[:len(words)].tolist())) == len(words) and (found[:len(words)] == found[:len(words) - 1:-1]).all()


def test_token_counts_add_up_the_best_segmentations(spark, monkeypatch):
    """Made-up pieces of equal score, so that the best segmentation of a word has the fewest pieces."""
    pieces = ["\u2581", "a", "b", "ab", "ba", "\u2581a", "aba", *(f"<0x{b:02X}>" for b in "é".encode())]
    monkeypatch.setattr(token_counts, "load_scores", lambda path: dict.fromkeys(pieces, -1.0))

    def fewest(word):
        best = [0] + [99] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = min([best[start] + 1 for start in range(end) if word[start:end] in pieces] or [best[end - 1] + 2])
        return best[-1]
    texts = [None, "", "abab ba", "aba  aba\nbbb a", "é ab", "ab " * 2000]
    want = {i: (sum(fewest("\u2581" + w) for w in (t or "").split()), len((t or "").split())) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_tokens, r.n_words) for r in token_counts.count_tokens(_docs(spark, texts), "unused").collect()} == want


@pytest.mark.parametrize("operator", [
    token_counts.count_tokens,
    lambda d: containment.drop_contaminated(d, d.sparkSession.createDataFrame([], "item_id long, text string")),
    lambda d: host_reputation.judge_urls(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")),
                                         d.select(F.col("doc_id").alias("page_id"), F.lit(1).alias("bad")), []),
    suffix_trees.remove_repeats, sparse_suffixes.shared_passages, exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates,
    mixture.mix_sources, lambda d: language_crf.identify_languages(d, F.lit(True))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(_docs(spark, ["x"]).where("doc_id < 0")).count() == 0
