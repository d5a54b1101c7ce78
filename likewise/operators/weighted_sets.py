"""Similar items by weighted Jaccard: how much of their watch time two titles share, user by user.

Consistent weighted sampling takes one (user, level) per item and hash function, so that two items agree with a
probability equal to their weighted Jaccard similarity. These samples take the place of min-wise hashes in the banded
search, and every candidate is verified exactly.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.operators.matrix import ITEM, USER
from likewise.operators.minhash import fold_signatures, lsh_bands, lsh_candidates
from likewise.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_samples(users: np.ndarray, weights: np.ndarray, num_hashes: int) -> np.ndarray:
    """For each (user, weight) and hash function: the rank of its sample in the upper half, its name in the lower.

    A sample's rank and name depend on the user, the function and the weight's level alone, on a scale whose
    random steps belong to the user and the function. An item keeps its lowest value.
    """
    seeds = _mixed(np.arange(1, num_hashes + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    base = _mixed(_mixed(users.astype(np.int64).view(np.uint64))[:, None] ^ seeds)
    u = [(_mixed(base + np.uint64(i)) >> np.uint64(11)) * 2.0**-53 + 2.0**-54 for i in range(1, 6)]
    step, shift = -np.log(u[0] * u[1]), u[2]
    level = np.floor(np.log(weights)[:, None] / step + shift)
    rank = -np.log(u[3] * u[4]) / np.exp(step * (level - shift + 1))
    name = _mixed(base ^ level.astype(np.int64).view(np.uint64)) >> np.uint64(32)
    return (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name).view(np.int64)


def similar_by_weight(weights: DataFrame, threshold: float = 0.5, num_hashes: int = 80, rows_per_band: int = 2) -> DataFrame:
    """(id_a, id_b, similarity) of item pairs with weighted Jaccard >= ``threshold``, each similarity exact.

    ``weights`` has (item_id, user_id, w), w above 0, one row per item and user. A true pair is
    missed when no band agrees: with probability 1e-5 at similarity 0.5 by default.
    """
    weights = materialize(weights.select(ITEM, USER, "w"))

    def samples(rows: pd.DataFrame) -> np.ndarray:
        return weighted_samples(rows[USER].to_numpy(), rows["w"].to_numpy(dtype=np.float64), num_hashes)

    pairs = lsh_candidates(materialize(lsh_bands(fold_signatures(weights, samples), rows_per_band)))
    sizes = materialize(weights.groupBy(ITEM).agg(F.sum("w").alias("total"), F.count(F.lit(1)).alias("n")))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col(ITEM).alias(f"id_{side}"), F.col("total").alias(f"total_{side}"), F.col("n").alias(f"n_{side}")), f"id_{side}")
    fits = F.least("total_a", "total_b") >= threshold * F.greatest("total_a", "total_b")
    a_first = F.col("n_a") <= F.col("n_b")
    both = (pairs.where(fits)
            .select("id_a", "id_b", (F.col("total_a") + F.col("total_b")).alias("total"),
                    F.when(a_first, F.col("id_a")).otherwise(F.col("id_b")).alias("few"),
                    F.when(a_first, F.col("id_b")).otherwise(F.col("id_a")).alias("many"))
            .join(weights.select(F.col(ITEM).alias("few"), USER, F.col("w").alias("w_few")), "few")
            .join(weights.select(F.col(ITEM).alias("many"), USER, F.col("w").alias("w_many")), ["many", USER])
            .groupBy("id_a", "id_b", "total").agg(F.sum(F.least("w_few", "w_many")).alias("shared")))
    return (both.select("id_a", "id_b", (F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity"))
            .where(F.col("similarity") >= threshold))
