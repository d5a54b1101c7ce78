"""Long passages that several documents share, found with a sparse suffix array.

Only suffixes at minimiser positions are kept: of every ``spread`` consecutive
positions the one whose next words hash lowest. The choice depends on the words alone,
so copies of a passage keep suffixes at the same places, and a passage of
``passage`` words always has one within its first ``spread`` words. Sorted, suffixes
that share the rest of the passage become neighbours; those without such a
neighbour go. Matches are then extended to the left and right over the words of their
documents until they make up a whole passage or fail to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.text import text_bytes
from likewise.llm.word_hashes import WordBatch, word_batches
from likewise.session import materialize

ANCHOR_WORDS = 8


def _slide(values: np.ndarray, size: int, pick, fill: int, back: bool = False) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``size`` values from each position on, or up to it."""
    values = values[::-1] if back else values
    have = 1
    while have < size:
        step = min(have, size - have)
        values = pick(values, np.append(values[step:], np.full(min(step, len(values)), fill, np.uint64)))
        have += step
    return values[::-1] if back else values


def minimiser_places(words: WordBatch, spread: int) -> np.ndarray:
    """True where the hash of the next words is lowest within some ``spread`` consecutive positions; ties all count."""
    top = np.iinfo(np.uint64).max
    hashes = np.where(words.left >= ANCHOR_WORDS, words.runs(ANCHOR_WORDS), np.uint64(top))
    lowest = _slide(hashes, spread, np.minimum, top)
    return (_slide(lowest, spread, np.maximum, 0, back=True) == hashes) & (words.left >= ANCHOR_WORDS)


def shared_suffixes(source: DataFrame, passage: int, spread: int) -> DataFrame:
    """(doc_id, places): kept suffixes whose first ``passage - spread + 1`` words equal those of a neighbour.

    The sorted suffixes are cut into ranges by document as well, so copies of one passage may fill
    many tasks. The suffixes at the edge of a record batch have an unseen neighbour and always stay.
    """
    depth = passage - spread + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in word_batches(batches):
            at = np.flatnonzero(minimiser_places(words, spread) & (words.left >= depth))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.runs(depth)[at].view(np.int64)), pa.array(words.ids[words.row[at]]), pa.array(words.place[at])],
                names=["suffix", "doc_id", "place"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffix = batch.column("suffix").to_numpy()
            same = suffix[1:] == suffix[:-1]
            keep = np.ones(len(suffix), bool)
            keep[1:-1] = same[1:] | same[:-1]
            yield batch.filter(pa.array(keep)).select(["doc_id", "place"])

    return (source.mapInArrow(sample, "suffix long, doc_id long, place int")
            .repartitionByRange("suffix", "doc_id", "place").sortWithinPartitions("suffix", "doc_id", "place")
            .mapInArrow(neighbours, "doc_id long, place int")
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def shared_passages(docs: DataFrame, passage: int = 50, spread: int = 16) -> DataFrame:
    """(doc_id, start, n_words, first_doc_id): passages that also occur in a document with a smaller id.

    One row for each longest run of words in which every ``passage`` consecutive words occur in an
    earlier document; ``start`` counts words from 0 and ``first_doc_id`` is the smallest id that has
    the run's opening words. Documents without such a passage have no row, nor do null and blank
    texts, rows without an id and repeated rows of one id.
    """
    source = text_bytes(docs.where("doc_id is not null"))
    suffixes = shared_suffixes(source, passage, spread).select(F.col("doc_id").alias("_id"), "places")
    near = source.join(suffixes, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "places")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window of ``passage`` words that has a shared suffix within its first ``spread`` words."""
        for words in word_batches(batches):
            places = words.batch.column("places")
            first = np.cumsum(words.lengths) - words.lengths
            row = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
            at = first[row] + places.flatten().to_numpy()
            edge = np.zeros(len(words.words) + 1, np.int64)
            np.add.at(edge, np.maximum(at - spread + 1, first[row]), 1)
            np.add.at(edge, at + 1, -1)
            at = np.flatnonzero((np.cumsum(edge)[:-1] > 0) & (words.left >= passage))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.runs(passage)[at].view(np.int64)), pa.array(words.ids[words.row[at]]), pa.array(words.place[at])],
                names=["window", "doc_id", "start"])

    # Both sides of the join are written tables, so Spark can spread the copies of one passage over tasks.
    windows = materialize(near.mapInArrow(extend, "window long, doc_id long, start int"))
    first = materialize(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .where("first < last").select("window", "first"))
    copies = windows.join(first, "window").where("first < doc_id").select("doc_id", "start", "first").distinct()
    along = Window.partitionBy("doc_id").orderBy("start")
    run = F.col("start") - F.row_number().over(along)
    return (copies.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.count(F.lit(1)).alias("n"), F.min_by("first", "start").alias("first_doc_id"))
            .select("doc_id", "start", (F.col("n") + passage - 1).alias("n_words"), "first_doc_id"))
