"""Connected components of an edge table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.session import checkpoint_root


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each node ``a`` with neighbours ``b``, its pairs with the least node of the neighbourhood."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the least node that it can reach.

    Returns ``node, component`` for nodes that have an edge to another node;
    an isolated node, a self-loop or an empty table gives no row. Edges are
    rewired to ever smaller neighbours until nothing changes, which takes a
    number of rounds logarithmic in the longest chain. The neighbourhood
    minimum is pre-aggregated and joined back, so one node may hold a large
    share of all edges. Each round is checkpointed in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _nearest(large.where("a > b").distinct())
        now = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
               .unionByName(small.select("a", F.col("low").alias("b"))).where("a > b").distinct().checkpoint())
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
