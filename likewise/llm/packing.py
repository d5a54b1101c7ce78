"""Packing documents into training sequences of fixed length with little padding.

Every document becomes token ids with an end mark and is cut into full sequences and a rest. How
the rests share sequences is decided on the histogram of their lengths alone: the longest
lengths are placed first, each into the shortest packs that still have room, and only
the number of packs of each pattern is kept. That work depends on the sequence length, not on the
number of documents. The patterns then go back to the documents by rank: the first
document of a length takes the first slot of that length, and so on.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likewise.llm.text import text_bytes
from likewise.session import materialize

DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 0
GROUP_PIECES = 100_000
#: How byte-level tokenizers part a text before they merge bytes into tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside the Latin script and common punctuation, about which Unicode versions may differ, and long gaps.
UNUSUAL = re.compile("[^\t\n\r\x20-\x7E\u00A1-\u024F\u2010-\u2027\u2030-\u205E]|[\t\n\r ]{1000}")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes: printable characters stand for themselves, others for the rest in order."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class TextEncoder:
    """Token ids of texts by a byte-level tokenizers definition.

    Ordinary texts take a faster library that merges the same vocabulary to the same ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        parts = json.loads(definition)
        special = {token["content"] for token in parts["added_tokens"]}
        ranks = byte_ranks({t: i for t, i in parts["model"]["vocab"].items() if t not in special})
        self.fast = tiktoken.Encoding("fast", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=())


def token_pieces(docs: DataFrame, max_tokens: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): every document's ids and end mark, cut after ``max_tokens``."""
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(text.as_py().decode("utf-8", "replace")), END_ID).astype("<u4")
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start:start + max_tokens]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *[pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return text_bytes(docs).mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """How to pack ``histogram[length]`` pieces of every length: patterns and how many packs follow each.

    A pattern lists (length, times), longest first. Lengths are placed from the longest on, each into
    the shortest packs in which it fits, and into new packs where there are none.
    """
    room: dict[int, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for space in range(max_tokens, length - 1, -1):
            fits = space // length
            for pattern in sorted(room.get(space, {})):
                if not left:
                    break
                # Whole packs take as many pieces as fit; the last one takes what is left.
                packs = min(room[space][pattern], left // fits)
                for count, times in ((packs, fits), (1, left - packs * fits)):
                    if count and 0 < times <= fits and room[space][pattern] >= count:
                        room[space][pattern] -= count
                        room[space - times * length][(*pattern, (length, times))] += count
                        left -= count * times
                if not room[space][pattern]:
                    del room[space][pattern]
        fits = max_tokens // length
        if left // fits:
            room[max_tokens - fits * length][((length, fits),)] += left // fits
        if left % fits:
            room[max_tokens - left % fits * length][((length, left % fits),)] += 1
    return [(pattern, count) for space in sorted(room) for pattern, count in sorted(room[space].items())]


def _slots(patterns: list[tuple[tuple[tuple[int, int], ...], int]]) -> list[tuple[int, ...]]:
    """(length, first rank, end rank, times, first sequence, offset): which pieces of a length go where."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length, times in pattern:
            rows.append((length, taken[length], taken[length] + count * times, times, sequence, offset))
            taken[length] += count * times
            offset += length * times
        sequence += count
    return rows


def pack_documents(docs: DataFrame, max_tokens: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document is its token ids and one end mark, so null and empty texts are an end mark alone. A piece
    covers ``length`` of them from ``start`` on and lies at ``offset`` in its sequence; pieces of a sequence
    follow each other without gaps and have at most ``max_tokens`` ids together. ``ids_crc32`` is the checksum
    of the piece's ids as little-endian 32-bit numbers. Repeated rows are packed as often as they occur;
    no documents, no rows. ``tokenizer`` is a tokenizers file readable on the driver.
    """
    pieces = materialize(token_pieces(docs, max_tokens, tokenizer).withColumn("row", F.monotonically_increasing_id()))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(packing_patterns(histogram, max_tokens)),
        "length long, first_rank long, end_rank long, times long, first_sequence long, first_offset long")
    # Pieces of one length may be a large share of all: they are ranked in groups of bounded size.
    groups = sum(histogram.values()) // GROUP_PIECES + 1
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
             .select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead")))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    placed = (grouped.withColumn("inside", inside).join(ahead, ["length", "part"])
              .withColumn("rank", F.col("ahead") + F.col("inside"))
              .join(F.broadcast(slots), "length").where("rank >= first_rank and rank < end_rank"))
    turn = F.col("rank") - F.col("first_rank")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("first_sequence") + F.floor(turn / F.col("times"))).alias("sequence_id"),
                         (F.col("first_offset") + turn % F.col("times") * F.col("length")).alias("offset"))
