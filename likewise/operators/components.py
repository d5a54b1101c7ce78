"""Connected components of an undirected graph as iterated DataFrame joins.

Min-label propagation with pointer jumping: every node starts with its own id;
each round a node takes the smallest label among itself and its neighbours,
then jumps to its label's label. Each round is two joins and a grouped min,
and its result is written as a table under the shared checkpoint folder so lineage
stays short and a lost executor recomputes one round, not the whole loop.
Only the number of changed labels (a scalar) reaches the driver: the joins are
merge joins, since a broadcast side passes through the driver, and its copies
of all rounds would add up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.session import materialize


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """(node, component): component is the smallest node id connected to the node.

    Only nodes with at least one edge appear.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = materialize(both)
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
    labels = materialize(labels.withColumnRenamed("u", "node"))
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "v").hint("merge"), "v")
                   .groupBy("u").agg(F.min("label").alias("_offer")))
        step = (labels.join(offered.withColumnRenamed("u", "node").hint("merge"), "node", "left")
                .select("node", F.least("label", F.coalesce("_offer", "label")).alias("label")))
        # Read back from a table, the members of one giant component can be spread over tasks in the join.
        step = materialize(step)
        jumped = (step.join(step.select(F.col("node").alias("label"), F.col("label").alias("_ll")).hint("merge"),
                            "label", "left")
                  .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        jumped = materialize(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old").hint("merge"), "node")
                   .where(F.col("label") != F.col("_old")).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
