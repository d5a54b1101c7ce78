"""Word sequences as 64-bit numbers, for comparing passages of many texts at once.

Python tasks see the words of many texts as one array of hashes and compute
every window of words in a few vector operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FACTOR = np.uint64(0x9E3779B97F4A7C15)
GROUP_BYTES = 2_000_000
LONG_WORD = 256  # bytes; longer words are hashed one by one


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers with every input bit spread over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the byte strings that begin at ``starts`` in ``data`` and have ``sizes`` bytes.

    Eight bytes of all strings are taken in at a time, and mixed before the next eight.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, 0, (1,))
    found = mixed(sizes.astype(np.uint64) * FACTOR)
    short = sizes <= LONG_WORD
    alive, at = np.flatnonzero(short), 0
    while len(alive):
        unused = np.maximum(at + 8 - sizes[alive], 0).astype(np.uint64) * np.uint64(8)
        step = eights[starts[alive] + at] << unused
        found[alive] = mixed((found[alive] ^ step) * FACTOR)
        at += 8
        alive = alive[sizes[alive] > at]
    for i in np.flatnonzero(~short):
        digest = hashlib.blake2b(data[starts[i]:starts[i] + sizes[i]], digest_size=8).digest()
        found[i] ^= np.frombuffer(digest, np.uint64)[0]
    return found


class WordBatch:
    """The words of some texts one after another: hash, text number, place in the text and words left from there."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        text = batch.column("text")
        offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        solid = ~IS_SPACE[data]
        starts = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid[:-1])))
        sizes = np.flatnonzero(solid & (edge[1:] | ~np.append(solid[1:], False))) + 1 - starts
        self.words = word_hashes(data, starts, sizes)
        bounds = np.searchsorted(starts, offsets)
        self.lengths = np.diff(bounds)
        self.row = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.lengths)
        self.place = (np.arange(len(starts)) - np.repeat(bounds[:-1], self.lengths)).astype(np.int32)
        self.left = (np.repeat(bounds[1:], self.lengths) - np.arange(len(starts))).astype(np.int32)

    def runs(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each position on; positions with fewer words left have no meaning."""
        padded = np.concatenate([self.words, np.zeros(size, np.uint64)])
        total = np.zeros(len(self.words), np.uint64)
        for i in range(size):
            total *= FACTOR
            total += padded[i:i + len(total)]
        return mixed(total)


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    """The texts of record batches (doc_id, text as bytes, ...), a few megabytes at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        group = ends // GROUP_BYTES
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(group) else []
        for a, b in zip(cuts, cuts[1:]):
            yield WordBatch(batch.slice(a, b - a))
