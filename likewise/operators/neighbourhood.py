"""Pearson neighbourhoods and the user- and item-based rating predictors.

Correlations are built from sums (count, sum x, sum y, sum x^2, sum y^2,
sum xy) aggregated per pair, so each pair is a partial aggregate and ANSI
division errors on constant columns cannot occur. Pairs come from
``pairs_sharing``, which does not pair up everybody who rated a blockbuster.
Predictions are joins between the mirrored weight graph and the cells. A target
starts from whichever side has fewer rows for it and looks up the other side, so
neither a well-connected user nor a popular item alone makes a target expensive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.stats import fold_out_of_range, pearson_from_sums
from likewise.operators.matrix import ITEM, USER, leave_one_out_means
from likewise.operators.neighbour_lists import best_neighbour_items
from likewise.operators.overlap import pair_sums, pairs_sharing
from likewise.operators.pairs import mirror_edges
from likewise.session import materialize

COMBINE_MODES = ("weighted", "last")


def _pairs(cells: DataFrame, by: str, min_overlap: int) -> tuple[DataFrame, tuple[str, str]]:
    other = ITEM if by == USER else USER
    prefix = by.split("_")[0]
    out = (f"{prefix}_a", f"{prefix}_b")
    return pairs_sharing(cells, other, by, lambda n: F.lit(min_overlap), out), out


def corated_pairs(cells: DataFrame, by: str, min_overlap: int) -> DataFrame:
    """Pairs of users (``by='user_id'``) or items with at least ``min_overlap`` keys in common.

    ``cells`` holds one row per (user, item). Returns (<by>_a, <by>_b, n_common)
    named user_a/user_b or item_a/item_b.
    """
    pairs, out = _pairs(cells, by, min_overlap)
    return pairs.select(*out, "n_common").where(F.col("n_common") >= F.lit(min_overlap))


def pearson_weights(cells: DataFrame, by: str, min_overlap: int) -> DataFrame:
    """Pearson weight of every pair of users (or items) over the keys both rated.

    Each side is centred on its mean over the common keys only; pairs with
    fewer than ``min_overlap`` common keys or zero variance on a side get no
    weight. Returns (<prefix>_a, <prefix>_b, n_common, weight), a < b.
    """
    return weights_from_sums(*_pairs(cells, by, min_overlap), min_overlap)


def weights_from_sums(sums: DataFrame, out: tuple[str, str], min_overlap: int) -> DataFrame:
    """Pearson weights of pairs from their counts and sums; pairs without enough common keys or variance go."""
    n = F.col("n_common").cast("double")
    w = pearson_from_sums(n, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    return (sums.where(F.col("n_common") >= F.lit(min_overlap))
            .select(*out, "n_common", w.alias("weight"))
            .where(F.col("weight").isNotNull()))


def pearson_for_pairs(cells: DataFrame, pairs: DataFrame, min_overlap: int) -> DataFrame:
    """Item Pearson weights restricted to given (item_a, item_b) pairs.

    Each pair is expanded with the raters of its first item and probed against
    the second item's cells by an equi-join on (item, user).
    """
    a_cells = cells.select(F.col(ITEM).alias("item_a"), USER, F.col("r").alias("r_a"))
    b_cells = cells.select(F.col(ITEM).alias("item_b"), USER, F.col("r").alias("r_b"))
    joined = (pairs.select("item_a", "item_b").distinct()
              .join(a_cells, "item_a")
              .join(b_cells, ["item_b", USER]))
    return weights_from_sums(pair_sums(joined, "item_a", "item_b"), ("item_a", "item_b"), min_overlap)


def _neighbour_cells(targets: DataFrame, edges: DataFrame, cells: DataFrame, entity: str, other: str) -> DataFrame:
    """Each target (``entity``, ``other``) with the weighted neighbours of its entity that have a cell with the other.

    ``edges`` holds (entity, _nb_id, weight) and ``cells`` (_nb_id, other, ...). A target meets its edges first if these
    are fewer than the other's cells, else the cells; what it meets second is a point lookup.
    """
    n_edges = edges.groupBy(entity).agg(F.count(F.lit(1)).alias("_n_edges"))
    n_cells = cells.groupBy(other).agg(F.count(F.lit(1)).alias("_n_cells"))
    sized = materialize(targets.join(n_edges, entity).join(n_cells, other)
                        .select(entity, other, (F.col("_n_edges") <= F.col("_n_cells")).alias("_by_edges")))
    by_edges = sized.where("_by_edges").drop("_by_edges").join(edges, entity).join(cells, ["_nb_id", other])
    by_cells = sized.where("not _by_edges").drop("_by_edges").join(cells, other).join(edges, [entity, "_nb_id"])
    return by_edges.unionByName(by_cells)


def _combine(nb: DataFrame, keys: list[str], deviation: F.Column) -> DataFrame:
    """Per target: weighted sums and the last (highest-id) neighbour's signed deviation.

    Written at once: a report on several predictions then needs the disk for the neighbours of one, not of all.
    """
    return materialize(nb.groupBy(*keys).agg(
        F.sum(F.col("weight") * deviation).alias("_num"),
        F.sum(F.abs("weight")).alias("_den"),
        F.count(F.lit(1)).alias("n_neighbours"),
        F.max(F.struct(F.col("_nb_id"), (F.signum("weight") * deviation).alias("_last")))
        .alias("_last_nb")))


def predict_user_based(cells: DataFrame, user_means: DataFrame, weights: DataFrame,
                       targets: DataFrame, combine: str = "weighted",
                       loo_cells: DataFrame | None = None) -> DataFrame:
    """User-based estimate for each distinct (user_id, item_id) target.

    Neighbours v rated the item, have a non-null leave-one-out mean and a
    non-zero weight with the user. ``weighted``: mean(u) + sum w*d / sum |w|
    with d = r(v, i) - loo(v, i); ``last``: mean(u) + sign(w*) * d(v*) for the
    highest-id neighbour v*. Then folded once. No neighbour: mean(u),
    unfolded; a user without training rows: null. ``loo_cells`` overrides the
    neighbour table (cells with loo_mean), e.g. after imputation.
    Returns (user_id, item_id, prediction, n_neighbours).
    """
    if combine not in COMBINE_MODES:
        raise ValueError(f"combine must be one of {COMBINE_MODES}")
    loo = loo_cells if loo_cells is not None else leave_one_out_means(cells)
    raters = loo.where(F.col("loo_mean").isNotNull()).select(
        F.col(USER).alias("_nb_id"), ITEM, "r", "loo_mean")
    edges = mirror_edges(weights.where(F.col("weight") != 0), "user_a", "user_b",
                         USER, "_nb_id", ("weight",))
    t = targets.select(USER, ITEM).distinct()
    nb = _neighbour_cells(t, edges, raters, USER, ITEM)
    agg = _combine(nb, [USER, ITEM], F.col("r") - F.col("loo_mean"))
    means = user_means.select(USER, F.col("mean_rating").alias("_mean"))
    est = (F.col("_mean") + (F.col("_num") / F.col("_den")) if combine == "weighted"
           else F.col("_mean") + F.col("_last_nb._last"))
    return (t.join(agg, [USER, ITEM], "left").join(means, USER, "left")
            .select(USER, ITEM,
                    F.when(F.col("n_neighbours").isNull(), F.col("_mean"))
                    .otherwise(fold_out_of_range(est, F.col("_mean"))).alias("prediction"),
                    F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours")))


def predict_item_based(cells: DataFrame, item_means: DataFrame, weights: DataFrame,
                       targets: DataFrame, combine: str = "weighted") -> DataFrame:
    """Item-based estimate for each distinct (user_id, item_id) target.

    Neighbours j were rated by the user and have a non-zero weight with the
    item. ``weighted``: sum w*r(u, j) / sum |w| (ratings not centred);
    ``last``: sign(w*) * r(u, j*) for the highest-id neighbour j*. Folded once
    with mean(i). No neighbour: mean(i); an item without training rows: null.
    Returns (user_id, item_id, prediction, n_neighbours).
    """
    if combine not in COMBINE_MODES:
        raise ValueError(f"combine must be one of {COMBINE_MODES}")
    own = cells.select(USER, F.col(ITEM).alias("_nb_id"), "r")
    edges = mirror_edges(weights.where(F.col("weight") != 0), "item_a", "item_b",
                         ITEM, "_nb_id", ("weight",))
    t = targets.select(USER, ITEM).distinct()
    nb = _neighbour_cells(t, edges, own, ITEM, USER)
    agg = _combine(nb, [USER, ITEM], F.col("r"))
    means = item_means.select(ITEM, F.col("mean_rating").alias("_mean"))
    est = (F.col("_num") / F.col("_den") if combine == "weighted" else F.col("_last_nb._last"))
    return (t.join(agg, [USER, ITEM], "left").join(means, ITEM, "left")
            .select(USER, ITEM,
                    F.when(F.col("n_neighbours").isNull(), F.col("_mean"))
                    .otherwise(fold_out_of_range(est, F.col("_mean"))).alias("prediction"),
                    F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours")))


def recommend_user_based(cells: DataFrame, user_means: DataFrame, weights: DataFrame, k: int,
                         digits: int | None = None) -> DataFrame:
    """For every user, the ``k`` unrated items with the highest user-based estimate: (user_id, rank, item_id, score).

    Candidates are the items that a neighbour rated (w != 0, known leave-one-out mean) and the user did
    not; ties go to the smaller item_id. Only users in ``user_means`` get a list. ``digits`` rounds scores before ranking.
    """
    means = user_means.select(USER, F.col("mean_rating").alias("_mean"))
    edges = mirror_edges(weights.where(F.col("weight") != 0), "user_a", "user_b", USER, "_nb_id", ("weight",)).join(means, USER)
    raters = leave_one_out_means(cells).select(F.col(USER).alias("_nb_id"), ITEM, (F.col("r") - F.col("loo_mean")).alias("_d"))
    return best_neighbour_items(edges, raters, k, digits, 2 * weights.count(), cells.count())


def impute_from_neighbours(cells: DataFrame, weights: DataFrame, min_weight: float = 0.9) -> DataFrame:
    """Cells copied between users correlated above ``min_weight``.

    For every such pair each user receives every item only the other rated,
    at the other's cell rating. When several donors fill one cell the highest
    weight wins, then the lowest donor id. Returns
    (user_id, item_id, rating, donor_id, weight).
    """
    strong = mirror_edges(weights.where(F.col("weight") > F.lit(min_weight)),
                          "user_a", "user_b", USER, "donor_id", ("weight",))
    donor_cells = cells.select(F.col(USER).alias("donor_id"), ITEM, F.col("r").alias("rating"))
    offered = strong.join(donor_cells, "donor_id").join(cells.select(USER, ITEM), [USER, ITEM], "left_anti")
    best = offered.groupBy(USER, ITEM).agg(
        F.max(F.struct(F.col("weight"), (-F.col("donor_id")).alias("_neg_donor"),
                       F.col("rating"))).alias("_b"))
    return best.select(USER, ITEM, F.col("_b.rating").alias("rating"),
                       (-F.col("_b._neg_donor")).alias("donor_id"), F.col("_b.weight").alias("weight"))


def enlarge_cells(cells: DataFrame, imputed: DataFrame) -> DataFrame:
    """Training cells plus imputed cells (which never overlap: imputation fills gaps only)."""
    return (cells.select(USER, ITEM, "r")
            .unionByName(imputed.select(USER, ITEM, F.col("rating").alias("r"))))
