"""The items that each user's neighbours speak for most, found without sending every (user, item) sum over the network.

A user's neighbours rated thousands of items together, so the sums far outnumber the ratings and the weights they come
from. Users and items are therefore dealt into blocks. A task holds the weights of one block of users and the ratings of
one block of items, adds up all their sums and returns only each user's best items.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.stats import fold_estimates, round_half_up
from likewise.operators.matrix import ITEM, USER
from likewise.operators.overlap import number_ranges
from likewise.operators.pairs import top_k_per_group

#: A task holds so many weights and so many ratings at most, about 60 bytes each.
BLOCK_EDGES = 4_000_000
BLOCK_CELLS = 6_000_000
#: Enough blocks of users for all tasks of a small cluster, however few the weights.
MIN_USER_BLOCKS = 16
#: So many meetings of a user and a neighbour's rating are sorted at once.
MEETINGS_AT_ONCE = 1 << 21


def _best_items(k: int, digits: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The task of a block of users and a block of items: weights and ratings in, the ``k`` best items of each user out."""
    def best(edges: pa.Table, cells: pa.Table) -> pa.Table:
        user, neighbour, weight, mean = (edges.column(c).to_numpy() for c in (USER, "_nb_id", "weight", "_mean"))
        order = np.lexsort((neighbour, user))
        user, neighbour, weight, mean = user[order], neighbour[order], weight[order], mean[order]
        rater, item, deviation = (cells.column(c).to_numpy() for c in ("_nb_id", ITEM, "_d"))
        order = np.lexsort((item, rater))
        rater, item, deviation = rater[order], item[order], deviation[order]
        items, item_at = np.unique(item, return_inverse=True)
        users, first = np.unique(user, return_index=True)
        first = np.append(first, len(user))
        starts = np.searchsorted(rater, neighbour)
        meetings = np.searchsorted(rater, neighbour, "right") - starts
        before = np.concatenate(([0], np.cumsum(meetings)))[first]
        own, own_end = np.searchsorted(rater, users), np.searchsorted(rater, users, "right")
        found, low = [], 0
        while low < len(users):
            high = max(low + 1, int(np.searchsorted(before, before[low] + MEETINGS_AT_ONCE, "right")) - 1)
            rows = np.arange(first[low], first[high])
            mine, their = np.repeat(rows, meetings[rows]), number_ranges(starts[rows], meetings[rows])
            known = ~np.isnan(deviation[their])
            mine, their = mine[known], their[known]
            place = (np.searchsorted(first, mine, "right") - 1 - low) * len(items) + item_at[their]
            rated = (np.repeat(np.arange(high - low), own_end[low:high] - own[low:high]) * len(items)
                     + item_at[number_ranges(own[low:high], own_end[low:high] - own[low:high])])
            base, low = low, high
            order = np.argsort(place, kind="stable")
            place, mine, their = place[order], mine[order], their[order]
            runs = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else order
            if not len(runs):
                continue
            total = np.add.reduceat(weight[mine] * deviation[their], runs)
            size = np.add.reduceat(np.abs(weight[mine]), runs)
            place = place[runs]
            new = ~np.isin(place, rated)
            place, total, size = place[new], total[new], size[new]
            at = place // len(items) + base
            score = fold_estimates(mean[first[at]] + total / size, mean[first[at]])
            score = score if digits is None else round_half_up(score, digits)
            order = np.lexsort((place, -score, at))
            at, place, score = at[order], place[order], score[order]
            kept = np.arange(len(at)) - np.searchsorted(at, at) < k
            found.append((users[at[kept]], items[place[kept] % len(items)], score[kept]))
        columns = map(np.concatenate, zip(*found)) if found else (user[:0], item[:0], weight[:0])
        return pa.table(dict(zip((USER, ITEM, "score"), map(pa.array, columns))))

    return best


def best_neighbour_items(edges: DataFrame, cells: DataFrame, k: int, digits: int | None, n_edges: int, n_cells: int) -> DataFrame:
    """(user_id, rank, item_id, score): for every user the ``k`` unrated items with the highest estimates.

    ``edges`` holds (user_id, _nb_id, weight, _mean), the user's weighted neighbours and own mean, and ``cells`` all
    ratings as (_nb_id, item_id, _d), where _d is the deviation from the rater's mean or null. An estimate is the mean
    plus the weighted average of the neighbours' deviations, folded into the scale. ``n_edges`` and ``n_cells`` are
    their numbers of rows, which decide how many blocks there are.
    """
    user_blocks, item_blocks = max(MIN_USER_BLOCKS, -(-n_edges // BLOCK_EDGES)), max(1, -(-n_cells // BLOCK_CELLS))

    def every(blocks: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    dealt_edges = (edges.withColumn("_users", F.pmod(F.xxhash64(USER), F.lit(user_blocks)).cast("int"))
                   .withColumn("_items", every(item_blocks)))
    dealt_cells = (cells.withColumn("_items", F.pmod(F.xxhash64(ITEM), F.lit(item_blocks)).cast("int"))
                   .withColumn("_users", every(user_blocks)))
    best = (dealt_edges.groupBy("_users", "_items").cogroup(dealt_cells.groupBy("_users", "_items"))
            .applyInArrow(_best_items(k, digits), f"{USER} long, {ITEM} long, score double"))
    top = top_k_per_group(best, USER, [F.col("score").desc(), F.col(ITEM)], k)
    return top.select(USER, F.col("rank").cast("int").alias("rank"), ITEM, "score")
