"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpointed



def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them.

    ``links`` has rows (node, other) with other < node. With ``both_ways`` a node sees
    all neighbours and moves the larger ones; otherwise it sees and moves the smaller
    ones and itself.
    """
    seen = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))) if both_ways else links
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = seen.join(least, "node")
    if both_ways:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    below = moved.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return below.unionByName(least.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links``: columns ``node`` and ``other``, both integers, in any direction, repeats
    allowed. Returns ``node``, ``component`` for every node that isn't the smallest of its
    component; nodes without links don't appear. No links give no rows.

    Each pass joins the links with one minimum per node, so a node with very many links is
    a skewed join key, which Spark splits, never a collected group. The number of passes
    grows with the logarithm of the longest chain.
    """
    at = links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()
    at, before = checkpointed(at), None
    while True:
        state = at.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return at.select("node", F.col("other").alias("component"))
        before = state
        at = checkpointed(_hang(_hang(at, both_ways=True), both_ways=False))
