"""Cosine similarity of 0/1 rater vectors.

Two candidate generators, both followed by the exact cosine c / sqrt(n_a n_b):

- min-wise hashing (default): every pair at cosine >= t has Jaccard >= t^2,
  so the min-wise signatures of Jaccard search, banded two rows at a time,
  find such pairs with near certainty at a small candidate cost;
- random hyperplanes with permute-and-sort search: one bit per hyperplane
  (the sign of the projection; Charikar 2002), items sorted under several
  permutations of the bits and paired when fewer than ``beam`` places apart
  (Ravichandran, Pantel and Hovy 2005).

The sort needs no global ordering task: items with equal signatures are neighbours
in every order, so an item's position is the number of items whose signature
comes earlier (a running sum over at most 2^bits signatures per permutation)
plus its rank among the items with its own signature.

Neighbours far outnumber items, so only items travel: each one carries its
positions in all orders, and a stretch of one order finds and counts its pairs
in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likewise.functions.hashing import hash_coefficients, hashed_id, md5_prefix_int, plane_weight
from likewise.operators.matrix import ITEM, USER, set_sizes
from likewise.operators.minhash import exact_pairs, lsh_bands, lsh_candidates, minhash_signatures, shared_counts
from likewise.session import materialize

#: One task looks at so many places of a bit order at once.
STRETCH = 4096

# The function that finds near pairs is shipped to executors by value, as in ``minhash``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hyperplane_signatures(inter: DataFrame, bits: int = 20, seed: int = 5) -> DataFrame:
    """(item_id, bits): bit k is 1 when the item's projection on plane k is positive.

    ``inter`` holds distinct (item_id, user_id) rows; projections are exact
    integer sums of plane weights over the item's users.
    """
    coeffs = hash_coefficients(bits, seed)
    x = inter.select(ITEM, hashed_id(F.col(USER)).alias("_x"))
    sums = x.groupBy(ITEM).agg(*[F.sum(plane_weight(F.col("_x"), a, b)).alias(f"_s{k}")
                                  for k, (a, b) in enumerate(coeffs)])
    return sums.select(ITEM, F.array(*[(F.col(f"_s{k}") > 0).cast("int") for k in range(bits)])
                       .alias("bits"))


def bit_permutations(bits: int, permutations: int, seed: int = 5) -> list[list[int]]:
    """Permutation p orders the bits by md5("{seed}:p:{p}:{k}"), ties by k."""
    return [sorted(range(bits), key=lambda k: (md5_prefix_int(f"{seed}:p:{p}:{k}"), k))
            for p in range(permutations)]


def permuted_keys(signatures: DataFrame, bits: int = 20, permutations: int = 18,
                  seed: int = 5) -> DataFrame:
    """(perm, item_id, key): the signature read in permutation p's bit order, as an integer."""
    orders = F.array(*[F.lit(order) for order in bit_permutations(bits, permutations, seed)])
    key = F.aggregate("_order", F.lit(0).cast("bigint"), lambda read, k: read * 2 + F.get("bits", k))
    return (signatures.select(ITEM, "bits", F.posexplode(orders).alias("perm", "_order"))
            .select("perm", ITEM, key.alias("key")))


def sorted_positions(signatures: DataFrame, bits: int = 20, permutations: int = 18, seed: int = 5) -> DataFrame:
    """(item_id, places): position of each item in every bit order, sorted by (permuted signature, item_id)."""
    counts = signatures.groupBy("bits").agg(F.count(F.lit(1)).alias("_n"))
    # A signature takes the place of an item here, so that ``permuted_keys`` reads each signature once.
    keys = permuted_keys(counts.select(F.struct("bits", "_n").alias(ITEM), "bits"), bits, permutations, seed)
    before = Window.partitionBy("perm").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keys.select("perm", f"{ITEM}.bits", F.coalesce(F.sum(f"{ITEM}._n").over(before), F.lit(0)).alias("_start"))
              .groupBy("bits").agg(F.sort_array(F.collect_list(F.struct("perm", "_start"))).alias("_starts")))
    rank = F.row_number().over(Window.partitionBy("bits").orderBy(ITEM)) - 1
    return (signatures.select(ITEM, "bits", rank.alias("_rank")).join(starts, "bits")
            .select(ITEM, F.transform("_starts", lambda s: (s["_start"] + F.col("_rank")).cast("int")).alias("places")))


def _near_in_stretch(beam: int, stretch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs of one stretch of one bit order that are not near each other in an earlier order."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        perm, first = rows["perm"][0].as_py(), rows["_stretch"][0].as_py() * stretch
        ids = rows[ITEM].to_numpy()
        places = rows["places"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(places[:, perm])
        ids, places = ids[order], np.ascontiguousarray(places[order].T)
        own = int(np.searchsorted(places[perm], first + stretch))
        found = []
        for apart in range(1, min(beam, len(ids))):
            n = min(own, len(ids) - apart)
            gaps = np.abs(places[:, apart:apart + n] - places[:, :n])
            near = gaps < beam
            new = np.flatnonzero(~near[:perm].any(axis=0))
            a, b = ids[new], ids[new + apart]
            found.append((np.minimum(a, b), np.maximum(a, b), near[:, new].sum(axis=0), gaps[:, new].min(axis=0)))
        if found:
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, names=["id_a", "id_b", "n_perms", "gap"])

    return pairs


def near_pairs(positions: DataFrame, beam: int) -> DataFrame:
    """(id_a, id_b, n_perms, gap): item pairs fewer than ``beam`` places apart in some bit order.

    ``n_perms`` counts these orders and ``gap`` is the least distance in any. Each order is cut into stretches; the
    first items of a stretch are also copied to the one before it, so every pair meets in the stretch of its earlier
    item. A pair that is near in several orders is returned by the first of them.
    """
    stretch = max(STRETCH, beam)
    at = positions.select(ITEM, "places", F.posexplode("places").alias("perm", "_place"))
    own = F.floor(F.col("_place") / F.lit(stretch)).cast("int")
    copied = (F.col("_place") % stretch < beam - 1) & (own > 0)
    at = at.select(ITEM, "places", "perm", F.explode(F.when(copied, F.array(own, own - 1)).otherwise(F.array(own))).alias("_stretch"))
    return at.groupBy("perm", "_stretch").applyInArrow(
        _near_in_stretch(beam, stretch), "id_a long, id_b long, n_perms long, gap long")


def gaps_of_pairs(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """(id_a, id_b, gap): the least distance of given item pairs in any bit order."""
    a, b = (positions.select(F.col(ITEM).alias(f"id_{x}"), F.col("places").alias(f"_{x}")) for x in "ab")
    gap = F.array_min(F.zip_with("_a", "_b", lambda x, y: F.abs(x - y)))
    return pairs.join(a, "id_a").join(b, "id_b").select("id_a", "id_b", gap.cast("long").alias("gap"))


def sorted_neighbour_candidates(signatures: DataFrame, permutations: int = 18, beam: int = 150,
                                seed: int = 5, bits: int = 20) -> DataFrame:
    """(id_a, id_b, n_perms): item pairs fewer than ``beam`` places apart, and in how many bit orders."""
    return near_pairs(sorted_positions(signatures, bits, permutations, seed), beam).select("id_a", "id_b", "n_perms")


def neighbour_gaps(signatures: DataFrame, permutations: int = 18, beam: int = 150,
                   seed: int = 5, bits: int = 20) -> DataFrame:
    """(id_a, id_b, gap): the same pairs with their least distance in any bit order."""
    return near_pairs(sorted_positions(signatures, bits, permutations, seed), beam).select("id_a", "id_b", "gap")


def exact_cosine_pairs(inter: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs with cosine >= threshold, found exactly: (id_a, id_b, n_common, similarity).

    With c common users, c >= t * sqrt(n_a * n_b) and n_b >= c give c >= t^2 * n_a.
    """
    return exact_pairs(inter, threshold * threshold, cosine_of(), threshold)


def verify_cosine(pairs: DataFrame, inter: DataFrame, threshold: float | None = 0.5,
                  sizes: DataFrame | None = None) -> DataFrame:
    """Exact cosine c / sqrt(n_a * n_b) of candidate pairs, kept at or above ``threshold``.

    Cosine >= t needs min(n_a, n_b) / max(n_a, n_b) >= t^2, which prunes
    candidates before counting. Returns (id_a, id_b, n_common, similarity).
    """
    if sizes is None:
        sizes = set_sizes(inter, ITEM, "n")
    ratio = None if threshold is None else threshold * threshold
    out = (shared_counts(pairs, inter, sizes, ratio)
           .select("id_a", "id_b", "n_common", cosine_of().alias("similarity")))
    if threshold is not None:
        out = out.where(F.col("similarity") >= F.lit(threshold))
    return out


def cosine_of(n_common: str = "n_common") -> F.Column:
    """c / sqrt(n_a * n_b)."""
    return F.col(n_common) / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))


def min_jaccard_for_cosine(threshold: float) -> float:
    """Smallest Jaccard of two sets whose cosine is at least ``threshold``.

    With sizes n_a <= n_b, r = sqrt(n_a / n_b) >= t and c >= t * sqrt(n_a n_b),
    J = t r / (r^2 + 1 - t r) grows with r, so the minimum is at r = t:
    J_min = t^2 / (1 + t^2 - t^2) = t^2.
    """
    return threshold * threshold


def cosine_similar_items(inter: DataFrame, threshold: float = 0.5, num_hashes: int = 300, rows_per_band: int = 2,
                         seed: int = 5) -> DataFrame:
    """Item pairs at cosine >= threshold, every returned pair verified exactly.

    Every pair at cosine >= t has Jaccard >= t^2, so
    min-wise signatures banded in rows of ``rows_per_band`` catch such a pair
    unless no band collides, probability at most (1 - t^(2r))^bands
    (6.3e-5 for t = 0.5 and 150 bands of 2).
    Returns (id_a, id_b, similarity).
    """
    inter = materialize(inter)
    cand = lsh_candidates(materialize(lsh_bands(minhash_signatures(inter, num_hashes, seed), rows_per_band)))
    return verify_cosine(cand, inter, threshold).select("id_a", "id_b", "similarity")
