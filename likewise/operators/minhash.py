"""Set similarity: min-wise hashing, banded LSH, exact Jaccard.

A signature holds, per item and hash function, the least h_k(x(user)).
``min`` is idempotent, so repeated rows need no prior de-duplication, and
partial signatures of a hot item can be merged in any order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.hashing import PRIME, hash_coefficients, hashed_id
from likewise.operators.matrix import ITEM, USER, set_sizes
from likewise.operators.overlap import pairs_sharing
from likewise.operators.pairs import member_pairs
from likewise.session import materialize

SIGNATURE_SCHEMA = "item_id bigint, signature array<bigint>"

# The per-task signature functions below are shipped to executors by value, so
# they run even where this package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold_minima(value_rows: Callable[[pd.DataFrame], np.ndarray]):
    """mapInPandas step over rows sorted by item: the element-wise minimum of each item's value rows.

    Only one batch and the item that is still open are held, however many rows an item has.
    """
    def run(batches):
        open_item = None
        for pdf in batches:
            if pdf.empty:
                continue
            items = pdf[ITEM].to_numpy(dtype=np.int64)
            starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
            items, minima = items[starts], np.minimum.reduceat(value_rows(pdf), starts, axis=0)
            if open_item is not None:
                if open_item[0] == items[0]:
                    minima[0] = np.minimum(minima[0], open_item[1])
                else:
                    yield pd.DataFrame({ITEM: [open_item[0]], "signature": [open_item[1]]})
            open_item = items[-1], minima[-1]
            if len(items) > 1:
                yield pd.DataFrame({ITEM: items[:-1], "signature": list(minima[:-1])})
        if open_item is not None:
            yield pd.DataFrame({ITEM: [open_item[0]], "signature": [open_item[1]]})
    return run


def minhash_signatures(inter: DataFrame, num_hashes: int = 300, seed: int = 5,
                       item: str = ITEM, user: str = USER) -> DataFrame:
    """(item_id, signature): element k is the least h_k(x) over the item's users.

    x(user) is computed in the JVM, and the small (item, x) rows are shuffled by
    item. Adaptive execution cuts a partition that a hot item makes too large,
    so an item may end with a few partial signatures; these are merged by item.
    """
    a, b = np.array(hash_coefficients(num_hashes, seed), dtype=np.int64).T
    x = inter.where(F.col(item).isNotNull()).select(F.col(item).alias(ITEM), hashed_id(F.col(user)).alias("_x"))
    return fold_signatures(x, lambda rows: (np.multiply.outer(rows["_x"].to_numpy(dtype=np.int64), a) + b) % PRIME)


def fold_signatures(rows: DataFrame, value_rows: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """(item_id, signature): the element-wise minimum of the values that ``value_rows`` gives for an item's rows."""
    partial = (rows.hint("rebalance", ITEM).sortWithinPartitions(ITEM)
               .mapInPandas(_fold_minima(value_rows), SIGNATURE_SCHEMA))
    return partial.repartition(ITEM).sortWithinPartitions(ITEM).mapInPandas(
        _fold_minima(lambda rows: np.stack(rows["signature"].to_numpy())), SIGNATURE_SCHEMA)


def merge_signatures(*signature_frames: DataFrame) -> DataFrame:
    """Element-wise minimum of signatures of the same item from several sources.

    Signatures are min-aggregates, so the signature of a union of sets is the
    element-wise minimum of theirs; merging again with the same input is a no-op.
    """
    union = signature_frames[0]
    for other in signature_frames[1:]:
        union = union.unionByName(other)
    # Signatures travel whole: an item's few are merged where they meet.
    per_item = union.where(F.size("signature") > 0).groupBy(ITEM).agg(F.collect_list("signature").alias("_all"))
    least = F.reduce("_all", F.array().cast("array<bigint>"), lambda low, other: F.zip_with(low, other, lambda a, b: F.least(a, b)))
    return per_item.select(ITEM, least.alias("signature"))


def lsh_bands(signatures: DataFrame, rows_per_band: int = 3) -> DataFrame:
    """(item_id, band, bucket): consecutive slices of ``rows_per_band`` signature values.

    A signature whose length is not a multiple keeps a shorter last band.
    """
    n = F.size("signature")
    n_bands = F.ceil(n / F.lit(rows_per_band)).cast("int")
    return (signatures
            .select(ITEM, "signature", F.explode(F.sequence(F.lit(0), n_bands - 1)).alias("band"))
            .select(ITEM, F.col("band").cast("int").alias("band"),
                    F.slice("signature", F.col("band") * rows_per_band + 1, F.lit(rows_per_band))
                    .alias("bucket")))


def lsh_candidates(bands: DataFrame) -> DataFrame:
    """Distinct item pairs (id_a < id_b) sharing a bucket in some band, with ``n_bands``.

    Items are paired within each (band, bucket) through ``member_pairs``,
    keyed by a 64-bit hash of band and bucket, so a bucket shared by very many
    items is split into blocks instead of landing in one task. Band and bucket
    are compared again on each pair, so a hash collision never makes a
    candidate.
    """
    keyed = bands.select(F.xxhash64("band", "bucket").alias("_bk"), ITEM, "band", "bucket")
    pairs = member_pairs(keyed, "_bk", ITEM, values=("band", "bucket"))
    same = (F.col("band_a") == F.col("band_b")) & (F.col("bucket_a") == F.col("bucket_b"))
    return (pairs.where(same)
            .groupBy("id_a", "id_b").agg(F.count(F.lit(1)).cast("int").alias("n_bands")))


def flag_shared_bands(pairs: DataFrame, signatures: DataFrame, rows_per_band: int = 3) -> DataFrame:
    """(id_a, id_b, in_band): whether the two signatures agree on all values of at least one band."""
    side = {x: signatures.select(F.col(ITEM).alias(f"id_{x}"), F.col("signature").alias(f"_s{x}")) for x in "ab"}
    bands = F.sequence(F.lit(0), F.ceil(F.size("_sa") / F.lit(rows_per_band)).cast("int") - 1)
    agree = F.exists(bands, lambda b: F.slice("_sa", b * rows_per_band + 1, F.lit(rows_per_band))
                     == F.slice("_sb", b * rows_per_band + 1, F.lit(rows_per_band)))
    return (pairs.select("id_a", "id_b").join(side["a"], "id_a").join(side["b"], "id_b")
            .select("id_a", "id_b", agree.alias("in_band")))


def shared_counts(pairs: DataFrame, inter: DataFrame, sizes: DataFrame,
                  min_size_ratio: float | None = None) -> DataFrame:
    """Exact shared-user counts of candidate pairs: (id_a, id_b, n_a, n_b, n_common).

    Pairs whose size ratio min(n_a, n_b) / max(n_a, n_b) is below
    ``min_size_ratio`` are dropped first (they cannot reach the threshold).
    Each pair is expanded with the users of its smaller item and the larger
    item's (item, user) rows are probed by an equi-join, so no item's whole
    user set is ever materialised in one row.
    """
    p = with_set_sizes(pairs.select("id_a", "id_b").distinct(), sizes)
    if min_size_ratio is not None:
        p = p.where(F.least("n_a", "n_b") >= F.lit(min_size_ratio) * F.greatest("n_a", "n_b"))
    a_small = F.col("n_a") <= F.col("n_b")
    p = p.select("id_a", "id_b", "n_a", "n_b",
                 F.when(a_small, F.col("id_a")).otherwise(F.col("id_b")).alias("_small"),
                 F.when(a_small, F.col("id_b")).otherwise(F.col("id_a")).alias("_large"))
    small_rows = inter.select(F.col(ITEM).alias("_small"), F.col(USER).alias("_u"))
    large_rows = inter.select(F.col(ITEM).alias("_large"), F.col(USER).alias("_u"))
    return (p.join(small_rows, "_small")
            .join(large_rows, ["_large", "_u"], "left_semi")
            .groupBy("id_a", "id_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_common")))


def jaccard_of(n_common: str = "n_common") -> F.Column:
    """c / (n_a + n_b - c)."""
    c = F.col(n_common)
    return c / (F.col("n_a") + F.col("n_b") - c)


def verify_jaccard(pairs: DataFrame, inter: DataFrame, threshold: float | None = 0.5,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Exact Jaccard of candidate pairs, kept at or above ``threshold``.

    ``inter`` holds distinct (item_id, user_id) rows. Returns
    (id_a, id_b, n_common, similarity).
    """
    if sizes is None:
        sizes = set_sizes(inter, ITEM, "n")
    out = (shared_counts(pairs, inter, sizes, threshold)
           .select("id_a", "id_b", "n_common", jaccard_of().alias("similarity")))
    if threshold is not None:
        out = out.where(F.col("similarity") >= F.lit(threshold))
    return out


def cooccurrence_counts(inter: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Every item pair sharing at least one user: (id_a, id_b, n_common)."""
    kw = {} if block_rows is None else {"block_rows": block_rows}
    pairs = member_pairs(inter.select(USER, ITEM), USER, ITEM, **kw)
    return pairs.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("n_common"))


def with_set_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Attach n_a and n_b (each item's distinct user count) to (id_a, id_b, ...) pairs."""
    return (pairs
            .join(sizes.select(F.col(ITEM).alias("id_a"), F.col("n").alias("n_a")), "id_a")
            .join(sizes.select(F.col(ITEM).alias("id_b"), F.col("n").alias("n_b")), "id_b"))


def exact_pairs(inter: DataFrame, min_share: float, similarity: F.Column, threshold: float) -> DataFrame:
    """(id_a, id_b, n_common, similarity) of all item pairs at ``threshold`` or more, found exactly.

    A similar partner must share at least ``min_share`` of an item's users with it.
    """
    inter = materialize(inter)
    pairs = pairs_sharing(inter.withColumn("r", F.lit(1)), USER, ITEM, lambda n: F.greatest(F.lit(1), F.ceil(n * min_share - 1e-9)))
    return (with_set_sizes(pairs.select("id_a", "id_b", "n_common"), set_sizes(inter, ITEM, "n"))
            .select("id_a", "id_b", "n_common", similarity.alias("similarity"))
            .where(F.col("similarity") >= F.lit(threshold)))


def exact_jaccard_pairs(inter: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs with Jaccard >= threshold, found exactly; each shares at least that part of both items' users."""
    return exact_pairs(inter, threshold, jaccard_of(), threshold)


def jaccard_similar_items(inter: DataFrame, threshold: float = 0.5, num_hashes: int = 300,
                          rows_per_band: int = 3, seed: int = 5) -> DataFrame:
    """Item pairs at Jaccard >= threshold via min-wise hashing, each verified exactly.

    Precision is 1 by construction; a true pair is missed only when no band
    collides, probability (1 - s^r)^bands (1.6e-6 at s = 0.5, 100 bands of 3).
    """
    inter = materialize(inter)
    bands = materialize(lsh_bands(minhash_signatures(inter, num_hashes, seed), rows_per_band))
    cand = lsh_candidates(bands)
    return verify_jaccard(cand, inter, threshold).select("id_a", "id_b", "similarity")
