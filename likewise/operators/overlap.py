"""Pairs of members that share enough keys, found without sending the pairs over the network.

A popular key pairs up everybody who has it, so pairs far outnumber the rows they come from. The members are
therefore dealt into blocks, and every two blocks meet in one task, which finds and sums all pairs between them.
Only rows travel, once for each block, and the pairs that are returned. As rows travel so often, they are packed: keys
as their places by popularity, which are small numbers, and equal values side by side, which compress to almost nothing.

Within a task, each member first leaves out a few of its most popular keys, fewer than any partner must share with
it: a pair with enough keys in common still meets at another one. Pairs that can still reach the minimum then look
up the keys left out, so the result is exact.

Where all pairs are few, they are built directly by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.operators.pairs import member_pairs
from likewise.operators.ranking import with_rank
from likewise.session import materialize

#: Up to so many pairs are built directly; a task builds a few million in a second.
DIRECT_PAIRS = 15_000_000
#: A task holds the rows of two blocks, about 50 bytes each.
BLOCK_ROWS = 4_000_000
#: Enough blocks for 36 tasks, however few the rows; every further block is one more copy of all rows to send.
MIN_BLOCKS = 8
#: A member's keys travel in lists of about this length at most.
LIST_KEYS = 50_000
#: So many meetings of two members at a key are sorted at once.
MEETINGS_AT_ONCE = 1 << 21
MAX_LEFT_OUT = 4
SUMS = ("sx", "sy", "sxx", "syy", "sxy")


def pair_sums(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Count and sums of the values (r_a, r_b) of each pair (a, b)."""
    x, y = F.col("r_a"), F.col("r_b")
    return rows.groupBy(a, b).agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))


def number_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _Block:
    """The rows of one block's members; ``ids`` are ascending and ``at`` numbers each row's member among them."""

    def __init__(self, members: np.ndarray, needs: np.ndarray, chosen: np.ndarray, lengths: np.ndarray,
                 keys: np.ndarray, values: np.ndarray):
        self.ids, first, at = np.unique(members, return_index=True, return_inverse=True)
        self.needs, self.chosen = needs[first], chosen[first]
        self.at, self.keys, self.values = np.repeat(at, lengths), keys, values


def _meet(left: _Block, right: _Block) -> Iterator[tuple[np.ndarray, ...]]:
    """(left id, right id, n_common, sx, sy, sxx, syy, sxy) of the pairs with enough common keys, some at a time.

    A block that meets itself gives each pair once, the smaller id on the left.
    """
    width = len(right.ids)
    keys, key_at = np.unique(right.keys, return_inverse=True)
    places = key_at * width + right.at
    order = np.argsort(places)
    places, partners, theirs = places[order], right.at[order], right.values[order]
    starts = np.searchsorted(places, np.arange(len(keys) + 1) * width)
    found = np.minimum(np.searchsorted(keys, left.keys), len(keys) - 1)
    known = np.flatnonzero(keys[found] == left.keys)
    popularity = np.diff(starts)
    known = known[np.lexsort((-popularity[found[known]], left.at[known]))]
    member, key, own = left.at[known], found[known], left.values[known]
    bounds = np.searchsorted(member, np.arange(len(left.ids) + 1))
    left_out = np.where(left.needs < 4, 0, np.minimum(left.needs // 2, MAX_LEFT_OUT))
    meetings = np.where(np.arange(len(member)) - bounds[member] < left_out[member], 0, popularity[key])
    before = np.concatenate(([0], np.cumsum(meetings)))[bounds]
    low = 0
    while low < len(left.ids):
        high = max(low + 1, int(np.searchsorted(before, before[low] + MEETINGS_AT_ONCE, "right")) - 1)
        rows = np.arange(bounds[low], bounds[high])
        base, low = low, high
        rows = rows[meetings[rows] > 0]
        mine, their = np.repeat(rows, meetings[rows]), number_ranges(starts[key[rows]], meetings[rows])
        if left is right:
            once = member[mine] < partners[their]
            mine, their = mine[once], their[once]
        if not len(mine):
            continue
        # One sort brings a pair's meetings together; the lower bits say which meeting it is.
        bits = int(len(mine)).bit_length()
        met = np.sort(((member[mine] - base) * width + partners[their]) << bits | np.arange(len(mine)))
        pair, meeting = met >> bits, met & ((1 << bits) - 1)
        first = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        n = np.diff(np.append(first, len(pair)))
        a, b = pair[first] // width + base, pair[first] % width
        goal = np.maximum(left.needs[a], right.needs[b])
        able = (n + left_out[a] >= goal) & (left.chosen[a] | right.chosen[b])
        if not able.any():
            continue
        a, b, goal, n, first = a[able], b[able], goal[able], n[able], first[able]
        meeting = meeting[number_ranges(first, n)]
        x, y = own[mine[meeting]], theirs[their[meeting]]
        runs = np.cumsum(n) - n
        sums = [np.add.reduceat(v, runs) for v in (x, y, x * x, y * y, x * y)]
        for k in range(int(left_out[a].max())):
            row = bounds[a] + k
            looks = np.flatnonzero((k < left_out[a]) & (row < bounds[a + 1]))
            row = row[looks]
            place = key[row] * width + b[looks]
            at = np.minimum(np.searchsorted(places, place), len(places) - 1)
            hit = places[at] == place
            looks, x, y = looks[hit], own[row[hit]], theirs[at[hit]]
            n[looks] += 1
            for total, v in zip(sums, (x, y, x * x, y * y, x * y)):
                total[looks] += v
        enough = n >= goal
        yield left.ids[a[enough]], right.ids[b[enough]], n[enough], *[s[enough] for s in sums]


def _pairs_between(out: tuple[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task of two blocks: their rows in, their pairs out, the smaller id first."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
        low = high = 0
        for batch in batches:
            low, high = batch.column("_low")[0].as_py(), batch.column("_high")[0].as_py()
            for block in {low, high}:
                part = batch.filter(pc.equal(batch.column("_block"), block))
                keys, values = part.column("_keys"), part.column("_values")
                parts.setdefault(block, []).append(
                    (*[part.column(c).to_numpy(zero_copy_only=False) for c in ("_member", "_need", "_chosen")],
                     keys.value_lengths().to_numpy(), keys.flatten().to_numpy(), values.flatten().to_numpy()))
        blocks = {block: _Block(*map(np.concatenate, zip(*arrays))) for block, arrays in parts.items()}
        parts.clear()
        if not blocks or not all(len(block.ids) for block in blocks.values()):
            return
        for a, b, n, sx, sy, sxx, syy, sxy in _meet(blocks[low], blocks[high]):
            swap = a > b
            columns = [np.where(swap, b, a), np.where(swap, a, b), n, np.where(swap, sy, sx), np.where(swap, sx, sy),
                       np.where(swap, syy, sxx), np.where(swap, sxx, syy), sxy]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*out, "n_common", *SUMS])

    return pairs


def packed_rows(base: DataFrame, key: str, member: str) -> DataFrame:
    """Each member's rows as lists of numbered keys and their values: (_member, _need, _chosen, _keys, _values).

    ``base`` is a written table with _n, the member's number of keys, and _popularity, the key's number of members. A
    member with very many keys has several lists.
    """
    numbers = with_rank(base.select(key, "_popularity").distinct(), [F.desc("_popularity"), F.asc(key)], "_key")
    # Missing values count as common keys but add nothing to the sums.
    row = F.struct(F.coalesce(F.col("r").cast("double"), F.lit(0.0)).alias("r"), F.col("_key").cast("int").alias("key"))
    return (base.join(numbers.select(key, "_key"), key)
            .groupBy(F.col(member).alias("_member"), "_need", "_chosen",
                     F.pmod(F.xxhash64("_key"), F.ceil(F.col("_n") / LIST_KEYS)).alias("_list"))
            .agg(F.sort_array(F.collect_list(row)).alias("_rows"))
            .select("_member", "_need", "_chosen", F.col("_rows.key").alias("_keys"), F.col("_rows.r").alias("_values")))


def pairs_sharing(rows: DataFrame, key: str, member: str, need: Callable[[Column], Column],
                  out: tuple[str, str] = ("id_a", "id_b"), direct_pairs: int = DIRECT_PAIRS, *,
                  among: DataFrame | None = None) -> DataFrame:
    """Every pair of members that share at least as many keys as both need: (a, b, n_common, sx, sy, sxx, syy, sxy).

    Pairs that share fewer may be among them, with complete sums as well. ``rows`` holds (key, member, r), one row per
    key and member, with whole numbers as members and keys. ``need`` maps a member's number of keys to the number it
    must share with any partner, 1 at least. The sums run over the shared keys, x being the value ``r`` of the member
    with the smaller id. With ``among``, a frame of members, only pairs with one of them count.
    """
    a, b = out
    members = (rows.groupBy(member).agg(F.count(F.lit(1)).alias("_n"))
               .select(member, need(F.col("_n")).cast("long").alias("_need"), "_n").where("_n >= _need"))
    able = rows.select(key, member, "r").join(members, member)
    shared = able.groupBy(key).agg(F.count(F.lit(1)).alias("_popularity")).where("_popularity > 1")
    base = able.join(shared, key)
    if among is None:
        base = materialize(base.withColumn("_chosen", F.lit(True)))
    else:
        chosen = among.select(member).distinct().withColumn("_chosen", F.lit(True))
        base = materialize(base.join(chosen, member, "left").withColumn("_chosen", F.coalesce("_chosen", F.lit(False))))
    n_rows, n_pairs = base.agg(F.count(F.lit(1)), F.sum(F.col("_popularity") - 1)).first()
    if (n_pairs or 0) <= 2 * direct_pairs:
        return pair_sums(member_pairs(base, key, member, ("r", "_chosen"), out=out, degree="_popularity")
                         .where("_chosen_a or _chosen_b"), a, b)
    blocks = max(MIN_BLOCKS, -(-n_rows // BLOCK_ROWS))
    lists = packed_rows(base, key, member).withColumn("_block", F.pmod(F.xxhash64("_member"), F.lit(blocks)).cast("int"))
    met = (lists.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .select(F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
                   "_block", "_member", "_need", "_chosen", "_keys", "_values"))
    kind = rows.schema[member].dataType.simpleString()
    return met.groupBy("_low", "_high").applyInArrow(
        _pairs_between(out), f"{a} {kind}, {b} {kind}, n_common long, " + ", ".join(f"{s} double" for s in SUMS))
