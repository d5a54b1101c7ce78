"""Pair generation that survives hot keys, plus top-k per group.

``member_pairs`` emits every unordered pair of members sharing a key (items
rated by one user, users who rated one item). A plain self-join on the key
does all of a key's deg^2 / 2 pair work in one task, so one hot key (a trailer
watched by a third of all users) would stall the stage. Here a key with more
than ``block_rows`` members is cut into ``B = ceil(deg / block_rows)`` blocks
by a hash of the member; a row of block ``b`` joins as the low side of cells
(b, j), j >= b, and as the high side of cells (j, b), j <= b. Each pair of
blocks therefore meets in exactly one cell, each cell is its own join key,
and no task sees more than ~block_rows^2 pairs. Keys below the limit pay
nothing extra (one cell).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likewise.session import materialize

DEFAULT_BLOCK_ROWS = 2000


def member_pairs(df: DataFrame, key: str, member: str, values: tuple[str, ...] = (),
                 block_rows: int = DEFAULT_BLOCK_ROWS, out: tuple[str, str] = ("id_a", "id_b"),
                 degree: str | None = None) -> DataFrame:
    """Unordered member pairs per key: (key, id_a, id_b, <v>_a, <v>_b) with id_a < id_b.

    ``df`` must hold one row per (key, member). ``values`` are carried to both
    sides with suffixes ``_a`` (the smaller member) and ``_b``. ``degree`` names a column with
    each key's number of members, if ``df`` has one; such a frame is read twice and should be a written table.
    """
    a, b = out
    if degree is None:
        # A key with one member has no pairs: its row is neither written nor joined.
        degree = "_deg"
        deg = df.groupBy(key).agg(F.count(F.lit(1)).alias(degree)).where(F.col(degree) > 1)
        # Both sides of the block join read one written copy of the rows.
        df = materialize(df.join(deg, key))
    base = (df.withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col(degree) / F.lit(block_rows))).cast("int"))
            .withColumn("_blk", F.pmod(F.xxhash64(F.col(member)), F.col("_nb")).cast("int")))
    low = (base.withColumn("_j", F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)))
           .select(F.col(key), F.col("_blk").alias("_lo"), F.col("_j").alias("_hi"),
                   F.col(member).alias("_m1"), *[F.col(v).alias(f"_v1_{v}") for v in values]))
    high = (base.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_blk"))))
            .select(F.col(key), F.col("_j").alias("_lo"), F.col("_blk").alias("_hi"),
                    F.col(member).alias("_m2"), *[F.col(v).alias(f"_v2_{v}") for v in values]))
    joined = low.join(high, [key, "_lo", "_hi"]).where(
        (F.col("_lo") != F.col("_hi")) | (F.col("_m1") < F.col("_m2")))
    first = F.col("_m1") < F.col("_m2")
    cols = [F.col(key),
            F.least("_m1", "_m2").alias(a),
            F.greatest("_m1", "_m2").alias(b)]
    for v in values:
        cols.append(F.when(first, F.col(f"_v1_{v}")).otherwise(F.col(f"_v2_{v}")).alias(f"{v}_a"))
        cols.append(F.when(first, F.col(f"_v2_{v}")).otherwise(F.col(f"_v1_{v}")).alias(f"{v}_b"))
    return joined.select(*cols)


def mirror_edges(edges: DataFrame, a: str, b: str, src: str, dst: str,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Both directions of each undirected edge: (src, dst, carry...)."""
    fwd = edges.select(F.col(a).alias(src), F.col(b).alias(dst), *carry)
    rev = edges.select(F.col(b).alias(src), F.col(a).alias(dst), *carry)
    return fwd.unionByName(rev)


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank",
                    spread_by: str | None = None, spread_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows per group by ``order`` (a total order), ranked 1..k.

    With ``spread_by`` a hot group is first cut by a hash of that column into
    ``spread_buckets`` sub-groups that each keep their own top k, so the final
    window per group sorts at most ``k * spread_buckets`` rows.
    """
    if spread_by is not None:
        sub = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread_buckets))
        w1 = Window.partitionBy(F.col(group), sub).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
