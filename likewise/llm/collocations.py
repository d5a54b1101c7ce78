"""Phrase collocations: word pairs, triples and longer runs that occur together more often than apart.

Python tasks turn the words of half a megabyte of text into numbers ranked by frequency. The
pairs of such numbers form a square that is cut into tiles: the few tiles of frequent words
hold most pairs and are counted with one dense array each, all others as sorted coordinates.
Counted pairs are ranked by frequency again, so that a pair and its next word are once more
a pair of small numbers; phrases of any length come from repeating that step.

A phrase cannot be frequent when one of its parts is not. Each round therefore counts only
phrases whose two longest parts passed the round before. Tasks test that with a bitmap of
fixed size: its rare false alarms cost a little work and are sorted out by the exact counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.word_hashes import FACTOR, mixed
from likewise.operators.pairs import top_k_per_group
from likewise.session import materialize

# Everything that ends a piece becomes a full stop; tabs and spaces only part words.
BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", b".........")
SEGMENT_BYTES = 500_000
TILE = 1024
DENSE_SHARE = 64  # a tile is dense when it holds more than a 64th as many pairs as cells
BITMAP_BITS = 27
KNOWN_WORDS = 100_000
BUCKET_BITS = 15  # Spark's bitmap functions cut positions into buckets of 32,768 bits


def segments(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of half a megabyte at a time, A-Z in lower case; a word ``.`` ends each piece.

    Cuts fall between pieces, so memory grows only with the longest piece without punctuation.
    """
    langs = batch.column("lang")
    for lang in pc.unique(langs).to_pylist():
        texts = batch.column("text").filter(pc.equal(langs, lang))
        held, size = [], 0
        for text in texts:
            held.append(text.as_buffer().to_pybytes())
            size += len(held[-1])
            if size >= SEGMENT_BYTES:
                yield from ((lang, words) for words in _cut(held))
                held, size = [], 0
        yield from ((lang, words) for words in _cut(held))


def _cut(texts: list[bytes]) -> Iterator[list[bytes]]:
    body = b".".join(texts).lower().translate(BREAKS)
    at = 0
    while at < len(body):
        end = body.find(b".", at + SEGMENT_BYTES)
        end = len(body) if end < 0 else end + 1
        yield body[at:end].replace(b".", b" . ").split()
        at = end


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, a): every word of every language with its number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in segments(batch):
                found = Counter(words)
                found.pop(b".", None)
                yield _rows(lang, pa.array(list(found), pa.binary()), np.fromiter(found.values(), np.int64, len(found)))

    return _summed(docs.mapInArrow(count, "lang string, phrase string, a long"))


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(counts)],
                                      names=["lang", "phrase", "a"])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs as ``left << 32 | right``, ascending, and their counts."""
    tile = (left // TILE) << 32 | (right // TILE)
    used, where, size = np.unique(tile, return_inverse=True, return_counts=True)
    dense = size * DENSE_SHARE > TILE * TILE
    keys, counts = [], []
    for t in np.flatnonzero(dense):
        own = where == t
        cells = np.bincount(left[own] % TILE * TILE + right[own] % TILE, minlength=TILE * TILE)
        full = np.flatnonzero(cells)
        keys.append(((used[t] >> 32) * TILE + full // TILE) << 32 | ((used[t] & 0xFFFFFFFF) * TILE + full % TILE))
        counts.append(cells[full])
    rest = ~dense[where]
    sparse, n = np.unique(left[rest] << 32 | right[rest], return_counts=True)
    keys, counts = np.concatenate([*keys, sparse]), np.concatenate([*counts, n])
    order = np.argsort(keys, kind="stable")
    return keys[order], counts[order]


def ranked(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The place of each key when the most frequent comes first."""
    places = np.empty(len(keys), np.int64)
    places[np.argsort(-counts, kind="stable")] = np.arange(len(keys))
    return places


def run_hashes(words: np.ndarray, size: int, lang: str) -> np.ndarray:
    """The bitmap position of each run of ``size`` words, given the words' checksums."""
    total = np.full(max(len(words) - size + 1, 0), zlib.crc32(lang.encode()), np.uint64)
    for i in range(size):
        total = mixed(total * FACTOR + words[i:i + len(total)])
    return (total >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def frequent_bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """One bit for each hash value, set where a phrase of ``phrases`` has it; 16 MB at most."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_hashes(np.array([zlib.crc32(w) for w in phrase.encode().split(b" ")], np.uint64), size, lang)[0]
                     for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["place"])

    buckets = (phrases.select("lang", "phrase").mapInArrow(place, "place long")
               .groupBy(F.shiftright("place", BUCKET_BITS).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.col("place") % (1 << BUCKET_BITS)).alias("bits")).collect())
    bitmap = np.zeros((1 << (BITMAP_BITS - BUCKET_BITS), 1 << (BUCKET_BITS - 3)), np.uint8)
    for row in buckets:
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def count_phrases(docs: DataFrame, size: int, shorter: DataFrame) -> DataFrame:
    """(lang, phrase, a) of phrases of ``size`` words whose parts of ``size - 1`` words may all be in ``shorter``."""
    spark = docs.sparkSession
    bitmap = spark.sparkContext.broadcast(frequent_bitmap(shorter, size - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        known = {b".": 0}
        sums = [0]
        for batch in batches:
            for lang, words in segments(batch):
                if len(known) > KNOWN_WORDS:
                    known, sums = {b".": 0}, [0]
                ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
                names = list(known)
                sums += [zlib.crc32(w) for w in names[len(sums):]]
                spot = run_hashes(np.array(sums, np.uint64)[ids], size - 1, lang)
                passed = bits[spot >> 3] >> (spot & 7).astype(np.uint8) & 1 > 0
                inside = np.cumsum(np.append(0, ids == 0))
                at = np.flatnonzero(passed[:-1] & passed[1:])
                at = at[inside[at + size] == inside[at]]
                if not len(at):
                    continue
                # The words in play, the most frequent first.
                used, place, times = np.unique(ids, return_inverse=True, return_counts=True)
                rank = ranked(used, times)
                word = np.empty(len(used), np.int64)
                word[rank] = used
                ids = rank[place]
                unit, parts = ids[at], []
                for i in range(1, size):
                    keys, counts = count_pairs(unit, ids[at + i])
                    if i + 1 < size:
                        rank = ranked(keys, counts)
                        unit = rank[np.searchsorted(keys, unit << 32 | ids[at + i])]
                        order = np.argsort(rank)
                        parts.append(keys[order])
                columns = []
                for level in [keys, *reversed(parts)]:
                    level = level if not columns else level[left]
                    columns.append(level & 0xFFFFFFFF)
                    left = level >> 32
                names = pa.array(names, pa.binary())
                columns = [names.take(pa.array(word[c])) for c in [left, *reversed(columns)]]
                yield _rows(lang, pc.binary_join_element_wise(*columns, b" "), counts)

    return _summed(docs.mapInArrow(count, "lang string, phrase string, a long"))


def phrase_score(a: str, left: str, right: str) -> F.Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    return F.expr(f"(cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)) * 1000000) "
                  f"div (cast({left} as decimal(15,0)) * cast({right} as decimal(15,0)))")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are cut at ``. , ; : ! ?`` and line breaks, and into words at spaces and tabs, with A-Z in
    lower case. Phrases are runs of 2 to ``max_words`` words within such a piece that occur ``a`` times,
    at least ``min_count``. A phrase is judged at its weakest cut into a first and a second part, which
    occur ``l`` and ``r`` times: ``score`` is a million times a*a / (l*r), rounded down, and of equally
    weak cuts the first counts. A phrase goes when a longer one contains it and occurs at least
    ``absorbed_percent`` percent as often. ``n`` counts the language's words. The first ``top`` stay by
    score, count and phrase. Null languages are ``und``; null and blank texts have no words, repeated rows
    count as often as they occur, and without any frequent phrase there are no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    words = materialize(count_words(texts))
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [words.where(F.col("a") >= min_count)]
    for size in range(2, max_words + 1):
        levels.append(materialize(count_phrases(texts, size, levels[-1]).where(F.col("a") >= min_count)))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)
    phrases = phrases.withColumn("words", F.split("phrase", " "))

    def part(start, size) -> F.Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = (phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    judged = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(phrase_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")))
    inner = (phrases.where(F.size("words") > 2)
             .select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("start"))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (judged.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = top_k_per_group(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, spread_by="phrase")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
