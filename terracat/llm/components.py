"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracat.llm.frames import kept


def _nearest(links: DataFrame) -> DataFrame:
    """For each node ``a`` the smallest node among itself and its partners."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``): ``root`` is the
    smallest node that can be reached from it.

    Each pass hangs the larger partners of a node on its smallest one, then the node and
    its smaller partners on the smallest of those, which shortens all paths at once; it
    ends when the links no longer change. A node with very many partners is never held
    together in one task: minima combine before the shuffle, and the joins back have one
    row per node on one side, so Spark can split the other. Nodes without links are absent.
    """
    links = kept(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        links = both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .filter("a <> b").distinct()
        low = _nearest(links)
        links = kept(links.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low)
                     .filter("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select("b").distinct()
    return links.union(roots.select("b", "b")).toDF("node", "root")
