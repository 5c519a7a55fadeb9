"""Recursive closure over an edge table (set semantics, cycle safe)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracat.session import checkpoint_root


def transitive_closure(edges: DataFrame, src: str = "parent", dst: str = "child") -> DataFrame:
    """All (ancestor, descendant, depth) pairs reachable by one or more edges.

    Breadth-first: each round joins the newest frontier with the edges and
    keeps only pairs not seen before (left anti join), so cycles end and depth
    is the shortest path length. The loop stops when a round adds nothing; each
    round's result is checkpointed to the shared folder to cut lineage.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    seen = e.select("a", "b", F.lit(1).alias("depth")).checkpoint()
    frontier = seen
    depth = 1
    while True:
        depth += 1
        step = frontier.alias("f").join(e.alias("e"), F.col("f.b") == F.col("e.a")) \
            .select(F.col("f.a").alias("a"), F.col("e.b").alias("b")).distinct()
        new = step.join(seen, ["a", "b"], "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        if new.isEmpty():
            break
        seen = seen.unionByName(new).checkpoint()
        frontier = new
    return seen
