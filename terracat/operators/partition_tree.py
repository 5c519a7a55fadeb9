"""Spatial partition tree: recursive widest-axis midpoint splits of item bounds.

Each level is one distributed pass: node statistics are aggregated per node
(one row per open node; a node only stays open while it holds more than
``max_items`` items and a level has at most 2^depth nodes, so the table is
bounded by min(rows / max_items, 2^max_depth)), broadcast, and every open item
takes one more path digit. Finished items leave the loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracat.session import checkpoint_root


def partition_tree(items: DataFrame, id_col: str, max_items: int = 10_000, max_depth: int = 20) -> DataFrame:
    """(id, path, depth) of each item; ``items`` has ``bbox`` (z span 0)."""
    spark = items.sparkSession
    checkpoint_root(spark)
    b = F.col("bbox")
    cur = items.select(id_col, ((b["xmin"] + b["xmax"]) / 2).alias("_cx"), ((b["ymin"] + b["ymax"]) / 2).alias("_cy"),
                       b["xmin"].alias("_x0"), b["ymin"].alias("_y0"), b["xmax"].alias("_x1"), b["ymax"].alias("_y1"),
                       F.lit("").alias("path"), F.lit(0).alias("depth")).checkpoint()
    done = []
    for depth in range(max_depth + 1):
        nodes = cur.groupBy("path").agg(
            F.count(F.lit(1)).alias("_n"), F.min("_x0").alias("nx0"), F.min("_y0").alias("ny0"),
            F.max("_x1").alias("nx1"), F.max("_y1").alias("ny1"))
        split_x = (F.col("nx1") - F.col("nx0")) >= (F.col("ny1") - F.col("ny0"))
        nodes = nodes.withColumn("_axis_x", split_x).withColumn(
            "_mid", F.when(split_x, (F.col("nx0") + F.col("nx1")) / 2).otherwise((F.col("ny0") + F.col("ny1")) / 2))
        open_nodes = nodes.filter((F.col("_n") > max_items) & F.lit(depth < max_depth)).select("path", "_axis_x", "_mid")
        # Open nodes each hold > max_items rows and a level has at most 2^depth
        # nodes, so the table has at most min(rows / max_items, 2^max_depth) rows.
        side = cur.join(F.broadcast(open_nodes), "path", "left").withColumn(
            "_child", F.when(F.col("_mid").isNull(), F.lit(None)).when(
                F.when(F.col("_axis_x"), F.col("_cx")).otherwise(F.col("_cy")) < F.col("_mid"), F.lit("0")).otherwise(F.lit("1")))
        sides = side.filter(F.col("_child").isNotNull()).groupBy("path").agg(
            F.countDistinct("_child").alias("_sides"))
        # A split with an empty side makes the node a leaf.
        real = sides.filter(F.col("_sides") == 2).select("path", F.lit(True).alias("_split"))
        side = side.join(F.broadcast(real), "path", "left")
        leaf_now = side.filter(F.col("_split").isNull()).select(id_col, "path", "depth")
        done.append(leaf_now.checkpoint())
        nxt = side.filter(F.col("_split").isNotNull()).select(
            id_col, "_cx", "_cy", "_x0", "_y0", "_x1", "_y1",
            F.when(F.col("path") == "", F.col("_child")).otherwise(F.concat_ws("_", "path", "_child")).alias("path"),
            (F.col("depth") + 1).alias("depth")).checkpoint()
        if nxt.isEmpty():
            break
        cur = nxt
    return reduce(DataFrame.unionByName, done).select(id_col, "path", F.col("depth").cast("int"))
