"""Temperature mixing of sources, realised as budgeted block permutations.

A source's weight is its token share to the power ``exponent``, normalised: 1
keeps the natural shares, 0 makes all sources equal. The exponent is found by
bisection: the mix gets as even as the target entropy asks, unless that
would repeat some source more often than the limit allows.

Each source then fills its part of the token budget with whole passes over its
documents and one partial pass. Every pass is a permutation by blocks: documents
fall into blocks by a hash of their id and the pass, whole blocks are taken while they fit the
budget, and only the block in which the budget ends is cut. So no task ever
orders more than one block, however large the source is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.text import words_of
from likewise.session import materialize

STEPS_AT_ONCE = 16


def _mix_at(shares: DataFrame, exponents: list[float], budget_ratio: float) -> list:
    """Per exponent: normaliser, entropy in nats and the most passes over any source."""
    grid = shares.withColumn("exponent", F.explode(F.array(*[F.lit(float(e)) for e in exponents])))
    raw = F.pow("share", "exponent")
    return (grid.groupBy("exponent")
            .agg(F.sum(raw).alias("norm"), F.sum(raw * F.ln("share")).alias("dot"),
                 F.max(raw / F.col("share")).alias("top"))
            .select("exponent", "norm", (F.ln("norm") - F.col("exponent") * F.col("dot") / F.col("norm")).alias("entropy"),
                    (F.col("top") / F.col("norm") * budget_ratio).alias("passes"))
            .orderBy("exponent").collect())


def source_weights(sources: DataFrame, budget_ratio: float = 1.0, target_entropy: float = 0.95,
                   max_passes: float = 4.0) -> DataFrame:
    """``sources`` (source, tokens) plus weight: the share of the mix each source gets.

    ``target_entropy`` is a share of the greatest possible entropy; ``max_passes``
    limits how often a source may be read for a budget of ``budget_ratio`` times all
    tokens. The smallest exponent between 0 and 1 that keeps the limit and does not
    overshoot the entropy is used; where even the natural shares break the limit,
    they stand. Sources without tokens get no weight.
    """
    total = sources.agg(F.sum("tokens"), F.count(F.when(F.col("tokens") > 0, 1))).first()
    if not total[1]:
        return sources.withColumn("weight", F.lit(0.0))
    shares = sources.where("tokens > 0").select((F.col("tokens") / F.lit(int(total[0]))).alias("share"))
    ceiling = target_entropy * math.log(total[1])
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        tried = _mix_at(shares, [low + (high - low) * i / STEPS_AT_ONCE for i in range(STEPS_AT_ONCE + 1)], budget_ratio)
        fits = [r.entropy <= ceiling + 1e-12 and r.passes <= max_passes for r in tried]
        if fits[0] or True not in fits:
            low = high = tried[0 if fits[0] else -1].exponent
        else:
            first = fits.index(True)
            low, high = tried[first - 1].exponent, tried[first].exponent
    norm = _mix_at(shares, [high], budget_ratio)[0].norm
    share = F.col("tokens") / F.lit(int(total[0]))
    return sources.withColumn("weight", F.when(F.col("tokens") > 0, F.pow(share, F.lit(high)) / norm).otherwise(0.0))


def mix_sources(docs: DataFrame, budget_ratio: float = 1.0, target_entropy: float = 0.95,
                max_passes: float = 4.0, block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The mix as rows (source, pass, block, place, doc_id, n_tokens), one for each time a document is read.

    Tokens are words; the budget is ``budget_ratio`` times the corpus. Reading by
    (pass, block, place) gives every source in a fresh order on each pass. A source
    reaches its budget to within its last document. A null source is a source of its
    own. Documents without words add nothing and do not appear; repeated rows are
    separate documents. No words at all, no rows.
    """
    counted = materialize(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("n_tokens"))).where("n_tokens > 0")
    sources = materialize(counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens")))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = int(total * budget_ratio)
    plan = (source_weights(sources, budget_ratio, target_entropy, max_passes)
            .select(F.col("source").alias("_source"), F.col("tokens"),
                    F.round(F.col("weight") * budget).cast("long").alias("quota"),
                    F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens)).cast("long").alias("blocks")))
    reads = (counted.join(plan, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("greatest(quota - 1, 0) div tokens"))))
             .withColumn("left", F.col("quota") - F.col("pass") * F.col("tokens"))
             .withColumn("order", F.xxhash64("doc_id", "pass", F.lit(seed)))
             .withColumn("block", F.pmod("order", "blocks")))
    whole = reads.where("left >= tokens")
    last = reads.where("left < tokens and left > 0")
    # Running totals over blocks, not documents, find the block in which the budget ends.
    before = Window.partitionBy("_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    fill = (last.groupBy("_source", "block").agg(F.sum("n_tokens").alias("size"))
            .withColumn("used", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .select(F.col("_source").alias("_s"), F.col("block").alias("_b"), "size", "used"))
    placed = last.join(fill, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
    taken = placed.where(F.col("used") + F.col("size") <= F.col("left"))
    inside = Window.partitionBy("_source", "block").orderBy("order", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.where((F.col("used") < F.col("left")) & (F.col("used") + F.col("size") > F.col("left")))
           .withColumn("ahead", F.col("used") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
           .where(F.col("ahead") < F.col("left")))
    columns = ["source", "pass", "block", F.col("order").alias("place"), "doc_id", "n_tokens"]
    return whole.select(*columns).unionByName(taken.select(*columns)).unionByName(cut.select(*columns))
