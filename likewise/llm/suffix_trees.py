"""Repeated passages by suffix trees over groups of suffixes with a common prefix.

A suffix is a text from one of its words on; two suffixes share an inner node of
depth ``d`` in the suffix tree when their first ``d`` words agree. Building one tree of a whole
corpus needs more memory than any task has, so suffixes are split into groups
by their first word, by two or four words where a group would be too large, and by all
``depth`` words at last. Rare prefixes share a group. In a
group, sorting brings the leaves below each deep node together.

Groups travel as packed columns, a few bytes per suffix. A passage that occurs
more often than a group may hold is counted by Spark's own grouping instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.text import text_bytes
from likewise.llm.word_hashes import WordBatch, word_batches

PREFIXES = (1, 2, 4)
FREQUENT = -1


def pack(steps: np.ndarray, width: int) -> bytes:
    """Whole numbers as their low ``width`` bytes, all first bytes first: long runs of zeros compress away."""
    return np.ascontiguousarray(steps.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """The numbers that ``pack`` wrote, modulo 256 to the power ``width``."""
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :width] = planes.T
    return steps.view("<i8").ravel()


def pack_places(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes]:
    """Places in documents, by id: each id as its distance from the last, each start from the last in its document."""
    steps = np.diff(docs, prepend=0)
    return pack(steps, 8), pack(np.where(steps == 0, np.diff(starts, prepend=0), starts), 4)


def unpack_places(docs: bytes, starts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places that ``pack_places`` wrote."""
    steps, places = unpack(docs, 8), unpack(starts, 4)
    first = np.flatnonzero(np.r_[True, steps[1:] != 0])
    total = np.cumsum(places)
    starts_of = total - np.repeat(total[first] - places[first], np.diff(np.r_[first, len(steps)]))
    return np.cumsum(steps), starts_of & 0xFFFFFFFF


def _bins(words: WordBatch, depth: int, bits: int) -> Iterator[np.ndarray]:
    """For each length of prefix, a number from the prefix's hash; the lengths share no numbers."""
    for level, length in enumerate((*PREFIXES, depth)):
        yield (words.runs(length) >> np.uint64(64 - bits)).astype(np.int64) + (level << bits)


def _groups(words: WordBatch, depth: int, bits: int, heavy: np.ndarray) -> np.ndarray:
    """The group of each suffix: the bin of its shortest prefix that is not too heavy."""
    group = np.full(len(words.words), FREQUENT)
    for own in _bins(words, depth, bits):
        group = np.where((group == FREQUENT) & ~np.isin(own, heavy), own, group)
        if (group != FREQUENT).all():
            break
    return group


def _heavy_bins(source: DataFrame, depth: int, bits: int, group_suffixes: int) -> np.ndarray:
    """The bins with more suffixes than a group may hold; only these few reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in word_batches(batches):
            whole = words.left >= depth
            for own in _bins(words, depth, bits):
                used, n = np.unique(own[whole], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n)], names=["bin", "n"])

    heavy = (source.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
             .where(F.col("n") > group_suffixes).select("bin").toPandas())
    return np.sort(heavy["bin"].to_numpy(np.int64))


def _judge_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Leaves below nodes of full depth that have a smaller document beside them, as one row per document."""
    windows = np.concatenate([np.frombuffer(w, np.uint8).reshape(7, -1).T for w in rows["windows"]])
    keys = np.zeros((len(windows), 8), np.uint8)
    keys[:, :7] = windows
    keys = keys.view("<u8").ravel()
    docs, starts = (np.concatenate(x) for x in zip(*map(unpack_places, rows["docs"], rows["starts"])))
    order = np.lexsort((docs, keys))
    keys, docs, starts = keys[order], docs[order], starts[order]
    node = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    later = docs > np.repeat(docs[node], np.diff(np.r_[node, len(keys)]))
    return _per_document(docs[later], starts[later])


def _per_document(docs: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    order = np.argsort(docs, kind="stable")
    docs, starts = docs[order], starts[order].astype(np.int32)
    first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, int)
    lists = np.split(starts, first[1:]) if len(docs) else []
    return pd.DataFrame({"doc_id": docs[first], "starts": pd.Series(lists, dtype=object)})


def repeated_windows(docs: DataFrame, depth: int = 13, group_suffixes: int = 1_000_000) -> DataFrame:
    """(doc_id, starts): where windows of ``depth`` words begin that also occur in a document with a smaller id.

    A document may have several rows. ``group_suffixes`` bounds what one task holds at a time.
    """
    source = text_bytes(docs.where("doc_id is not null"))
    # Bins grow in number with the corpus, so that one without frequent words holds a fraction of a group.
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, (size // (2 * group_suffixes)).bit_length())
    heavy = _heavy_bins(source, depth, bits, group_suffixes)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each group's suffixes of a batch as one packed row."""
        for words in word_batches(batches):
            group = _groups(words, depth, bits, heavy)
            whole = np.flatnonzero((words.left >= depth) & (group != FREQUENT))
            if not len(whole):
                continue
            order = whole[np.lexsort((words.ids[words.row[whole]], group[whole]))]
            window, doc = words.runs(depth), words.ids[words.row[order]].astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
            parts = [order[a:b] for a, b in zip(cuts, np.r_[cuts[1:], len(order)])]
            places = [pack_places(d, words.place[p].astype(np.int64)) for d, p in zip(np.split(doc, cuts[1:]), parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[order[cuts]]),
                 pa.array([np.ascontiguousarray(window[p].view(np.uint8).reshape(-1, 8)[:, :7].T).tobytes() for p in parts], pa.binary()),
                 pa.array([d for d, _ in places], pa.binary()), pa.array([p for _, p in places], pa.binary())],
                names=["part", "windows", "docs", "starts"])

    found = (source.mapInArrow(leaves, "part long, windows binary, docs binary, starts binary")
             .groupBy("part").applyInPandas(lambda rows: _judge_group(rows), "doc_id long, starts array<int>"))
    if not (heavy >= len(PREFIXES) << bits).any():
        return found

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in word_batches(batches):
            at = np.flatnonzero((words.left >= depth) & (_groups(words, depth, bits, heavy) == FREQUENT))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.runs(depth)[at].view(np.int64)), pa.array(words.ids[words.row[at]]), pa.array(words.place[at])],
                names=["window", "doc_id", "start"])

    rows = source.mapInArrow(frequent, "window long, doc_id long, start int")
    first = rows.groupBy("window").agg(F.min("doc_id").alias("first"))
    return found.unionByName(rows.join(first, "window").where("doc_id > first").select("doc_id", F.array("start").alias("starts")))


def remove_repeats(docs: DataFrame, depth: int = 13, group_suffixes: int = 1_000_000, with_text: bool = True) -> DataFrame:
    """One row per document: (doc_id, n_words, n_removed, kept_sha256) and, with ``with_text``, kept_text.

    A word goes when a window of ``depth`` words covers it whose words, in order, also begin somewhere
    in a document with a smaller id; windows are judged on the texts as they came. The words left
    are joined by single spaces. Texts shorter than a window, null and blank ones lose nothing. Rows that repeat an
    id are expected to repeat its text; rows without an id lose nothing. No documents, no rows.
    """
    repeats = (repeated_windows(docs, depth, group_suffixes).groupBy(F.col("doc_id").alias("_id"))
               .agg(F.flatten(F.collect_list("starts")).alias("starts")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, removed, digests, texts = [], [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = text.split()
                sizes.append(len(words))
                if starts is None:
                    removed.append(0)
                else:
                    edge = np.zeros(len(words) + depth + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + depth, -1)
                    keep = np.cumsum(edge)[:len(words)] == 0
                    words = [w for w, k in zip(words, keep) if k]
                    removed.append(sizes[-1] - len(words))
                kept = b" ".join(words)
                digests.append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    texts.append(kept.decode("utf-8", "replace"))
            rows = pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "n_removed": removed, "kept_sha256": digests})
            yield rows.assign(kept_text=texts) if with_text else rows

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = text_bytes(docs).join(repeats, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "starts")
    columns = f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string"
    return joined.mapInPandas(cut, columns + ", kept_text string" if with_text else columns)
