"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into ``max_bits + 3`` blocks. Two fingerprints that
differ in at most ``max_bits`` bits agree on at least three whole blocks, so
they meet under one of the keys made of three blocks; distances are then
checked in full. Equal fingerprints are merged first. A key with many
fingerprints is cut into cells of bounded size that together hold every pair,
and each cell reports one row per linked fingerprint, not its pairs.

Tables that grow with the documents meet in merge joins: a broadcast would pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from likewise.llm.text import text_bytes, unused_names
from likewise.operators.components import connected_components
from likewise.session import materialize

SHARED_BLOCKS = 3
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A bit is set when more than half of the shingles' XXH64 hashes (seed 42) have
    it; repeated shingles count each time. Fewer words than a shingle make one
    shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(starts) - span].tolist(), ends[span:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(body[a:b], 42) for a, b in
                           zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint): one row per document, the fingerprint as a signed long."""
    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return text_bytes(docs).select("doc_id", of("text").alias("fingerprint"))


def block_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks: every choice of three of the ``max_bits + 3`` blocks."""
    n = max_bits + SHARED_BLOCKS
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _star_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node linked to another within a cell, (node, smallest node it reaches)."""
    order = np.argsort(nodes)
    nodes, prints = nodes[order], prints[order]
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    root = near.argmax(axis=1)
    while True:
        step = np.array([root[row].min() for row in near])
        step = step[step]
        if (step == root).all():
            break
        root = step
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def close_links(prints: DataFrame, max_bits: int = 3, cell_rows: int = 1000) -> DataFrame:
    """Links (id_a, id_b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds (node, fingerprint), each fingerprint once. The links join
    every group that chains of close fingerprints hold together; they are not the
    list of all close pairs.
    """
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                               for i, m in enumerate(block_masks(max_bits))]))
    keyed = prints.select("node", "fingerprint", keys.alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / cell_rows).cast("int")
    # Every two parts meet in one cell, which also compares each part with itself.
    cells = (keyed.join(shared.hint("merge"), "key").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where("parts = 1 or part != other")
             .groupBy("key", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
             .where(F.size("nodes") > 1).select("nodes", "prints"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_star_links(np.asarray(n), np.asarray(p), max_bits)
                     for n, p in zip(batch["nodes"], batch["prints"])]
            if found:
                yield pd.DataFrame({"id_a": np.concatenate([a for a, _ in found]),
                                    "id_b": np.concatenate([b for _, b in found])})

    return cells.mapInPandas(link, "id_a long, id_b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 lower-case hexadecimal digits; ``component_id`` is the
    smallest doc_id reachable over fingerprints at most ``max_bits`` bits apart,
    the document itself included. Null and blank texts have fingerprint zero and
    link like any other. Repeated rows give repeated rows; documents without an
    id are left out of the links and get a null component. No documents, no rows.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(marked.where("doc_id is not null")
                        .groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(close_links(nodes, max_bits))
    named = (nodes.join(groups.hint("merge"), "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(named.hint("merge"), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents that stay, with all their columns: the smallest id of each component.

    Documents without an id are no copies of anything and stay.
    """
    key, = unused_names(docs, "kept_id")
    kept = (near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id")
            .select(F.col("doc_id").alias(key)).distinct())
    with_id = docs.where("doc_id is not null").join(kept.hint("merge"), F.col("doc_id") == F.col(key)).dropDuplicates([key])
    return with_id.drop(key).unionByName(docs.where("doc_id is null"))
