"""Connected components of a large graph by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then its
smaller neighbours likewise, until the edges are stars whose centre is the
component's smallest node.  Rounds grow with the logarithm of a component's
length.  Every round is stored, so a lost executor never restarts the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embargo_spark.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect neighbours to the smallest node among a node and its neighbours."""
    both = edges
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = both.join(centre, F.col("a") == F.col("node"))
    if larger:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(centre.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), all longs.

    A component is named by its smallest node.  Nodes without edges, self-loops
    and nulls do not appear; repeated edges change nothing.
    """
    now = edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        now = stored(_star(_star(now, larger=True), larger=False), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
