"""Drawing documents that resemble a target collection, by importance weights over hashed n-grams.

Words and short runs of words fall into a fixed number of buckets by checksum. A bucket's gain is the log
ratio of its share in the target texts to its share in the documents, and a document's weight is the
sum of its features' gains. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, each with odds that follow its weight.

Words come straight from UTF-8 bytes: one table of 256 bytes lower-cases A-Z and blanks the separators, and
``bytes.split`` does the rest. The checksum of a longer run continues that of the run before it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.text import text_bytes
from likewise.operators.ranking import with_rank

# Digits, letters and the bytes of all characters beyond ASCII make words; the rest separates them.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_counts(text: bytes, max_words: int) -> tuple[int, Counter]:
    """The number of words, and how often each checksum of a run of 1 to ``max_words`` words occurs."""
    words = text.translate(WORD_BYTES).split()
    found: Counter = Counter()
    for word, n in Counter(words).items():
        found[zlib.crc32(word)] += n
    seeds = [zlib.crc32(word) for word in words] if max_words > 1 else []
    for size in range(1, max_words):
        seeds = [zlib.crc32(b" " + word, seed) for seed, word in zip(seeds, words[size:])]
        found.update(seeds)
    return len(words), found


def _in_buckets(found: Counter, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(found, np.int64, len(found)) % buckets, np.fromiter(found.values(), np.int64, len(found))


def bucket_totals(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket; one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(total, *_in_buckets(feature_counts(text.as_buffer().to_pybytes(), max_words)[1], buckets))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in ``target`` to that in ``source``, rounded down."""
    s, t, size = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((a + 1) * (s + size) / ((b + 1) * (t + size))))
                     for a, b in zip(target.tolist(), source.tolist())], np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
                     buckets: int = 10_000, seed: str = "2024") -> DataFrame:
    """One row per document: (doc_id, n_features, weight, score, rank).

    Of the documents with at least ``min_words`` words, ``percent`` percent are drawn, rounded down: those with the
    highest score, and of equal scores the smaller id. ``rank`` counts them from 1 and is null for all others.
    ``score`` is the weight plus Gumbel noise, which a hash of ``seed`` and the id fixes for good; weight and noise
    are in thousandths. ``target`` has a column text. Null and blank texts have no features and weight 0. A null
    id counts as empty text in the hash and ranks first among equals; repeated rows are separate documents.
    """
    gains = bucket_gains(bucket_totals(docs, max_words, buckets), bucket_totals(target, max_words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, found = feature_counts(text.as_buffer().to_pybytes(), max_words)
                places, times = _in_buckets(found, buckets)
                rows.append((n_words, times.sum(), gains[places] @ times))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c) for c in columns]],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = text_bytes(docs).mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.select("doc_id", "n_features", "weight",
                            (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
                            (F.col("n_words") >= min_words).alias("eligible"))
    ranked = with_rank(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = ranked.agg(F.floor(percent * F.count_if("eligible") / 100).alias("drawn"))
    return (ranked.crossJoin(F.broadcast(drawn))
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank")))
