"""Benchmark decontamination: short test items found inside long documents.

A document's own minimum hashes say little about a short item inside it, so the
search runs from the item. Its sketch is the set of its smallest shingle hashes.
Items are partitioned by size, and the sketch grows with the size class just so far
that any document holding the asked share of the item's shingles must hold one of
the sketch: with ``n`` shingles and threshold ``t`` at most ``n - ceil(t * n)`` may
be missing, and the sketch has one more. No item is missed by chance. Every hit is verified by the exact share of the item's
shingles that the document holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.text import unused_names
from likewise.session import materialize

#: A sketch of more rows than this, at 16 bytes each, is joined by a shuffle instead of being sent to every executor.
BROADCAST_ROWS = 500_000


def _tokens() -> Column:
    """The runs of letters and digits of ``text`` in lower case: case, punctuation and spacing do not hide a copied item."""
    return F.filter(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(table: DataFrame, words: int, shorter: list[int] | None = None) -> DataFrame:
    """``table`` with ``text`` replaced by ``shingles``: the distinct hashes of its runs of ``words`` words.

    Fewer words make one run, none make none. ``shorter`` names more lengths whose runs are added.
    """
    hashes = F.transform(_tokens(), lambda w: F.xxhash64(w))

    def runs_of(size: int, h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(size)]))

    def runs(h: Column) -> Column:
        found = [runs_of(size, h) for size in [words, *(shorter or [])]]
        return F.when(F.size(h) > 0, F.array_distinct(F.concat(*found)))

    # The one-element array binds the word hashes to a name, so they are computed once per text.
    return table.withColumn("shingles", F.transform(F.array(hashes), runs)[0]).drop("text")


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8,
                    broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """(doc_id, item_id, containment): documents that hold at least ``threshold`` of an item's shingles.

    ``items`` has (item_id, text). An item of fewer than ``words`` words is one run of its own length, found
    wherever a document has it. Null and blank texts match nothing; repeated rows give one row per
    pair of ids; rows without an id are left out. No match, no rows.
    """
    items = items.select("item_id", "text").where("item_id is not null")
    shorter = [r[0] for r in items.select(F.size(_tokens()).alias("n")).where(F.col("n").between(1, words - 1)).distinct().collect()]
    wanted = (materialize(with_shingles(items, words)).where("shingles is not null")
              .select("item_id", F.col("shingles").alias("wanted")).distinct())
    missing = F.size("wanted") - F.ceil(F.size("wanted") * F.lit(threshold) - 1e-9)
    sketch = wanted.select("item_id", F.explode(F.slice(F.sort_array("wanted"), F.lit(1), (missing + 1).cast("int"))).alias("shingle")).distinct()
    held = with_shingles(docs.select("doc_id", "text").where("doc_id is not null"), words, shorter)
    if sketch.count() <= broadcast_rows:
        # The document's shingles stay at hand, so a hit is verified where it is found. explode_outer
        # keeps Spark from adding a filter that would compute all shingles a second time.
        hits = (held.select("doc_id", "shingles", F.explode_outer("shingles").alias("shingle"))
                .join(F.broadcast(sketch), "shingle")
                .groupBy("doc_id", "item_id", F.xxhash64("shingles")).agg(F.first("shingles").alias("shingles")))
    else:
        found = (held.select("doc_id", F.explode_outer("shingles").alias("shingle"))
                 .join(sketch, "shingle").select("doc_id", "item_id").distinct())
        hits = found.join(held, "doc_id")
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    return (hits.join(wanted, "item_id").select("doc_id", "item_id", share.alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that hold none of ``items``, with all their columns."""
    key, = unused_names(docs, "found_id")
    found = contained_items(docs, items, words, threshold).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(found, F.col("doc_id") == F.col(key), "left_anti")
