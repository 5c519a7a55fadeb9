"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of a group (a language, a shard) are the leaves of its tree in order of their ids;
eight neighbours at a time become one node, up to the group's root. The group roots are
combined in the same way to the root of the dataset.

A leaf's place is found without sorting the leaves. Ids are kept as bitmaps of 64 ids each,
empty ones left out, which every task builds for its rows and which are merged by group. A
directory holds the number of rows before each bitmap. The place of an id is that number and
the set bits before its own. Each level of the tree then puts its nodes in arrays of eight
slots, keyed by group and place, and hashes the arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracat.llm.frames import kept
from terracat.llm.running import totals_before
from terracat.operators.paging import global_index, group_positions

_BIT = "cast(id & 63 as int)"
#: Rows without an id lie in a bitmap before all others.
_NO_ID = -(1 << 57) - 1


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (grp, id, digest and more) with ``at``, the place in the group by id, and
    ``n``, the group's number of leaves."""
    worded = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(_NO_ID)))
    words = kept(worded.groupBy("grp", "word").agg(
        F.coalesce(F.bit_or(F.expr(f"shiftleft(1L, {_BIT})")), F.lit(0)).alias("bits"), F.count(F.lit(1)).alias("rows")))
    sizes = words.groupBy("grp").agg(F.sum("rows").alias("n"))
    directory = kept(totals_before(words, "grp", "word", ["rows"]).join(sizes, "grp"))
    crowded = F.col("rows") > F.bit_count("bits")
    found = worded.join(directory, ["grp", "word"])
    placed = found.filter(~crowded).withColumn(
        "at", F.col("rows_before") + F.bit_count(F.expr(f"bits & ~shiftleft(-1L, {_BIT})")))
    if directory.filter(crowded).take(1):
        within = group_positions(found.filter(crowded), ["grp", "word"], [F.col("id").asc_nulls_first(), F.col("digest").asc()])
        placed = placed.union(within.withColumn("at", F.col("rows_before") + F.col("_pos")).drop("_pos"))
    return placed.select(*leaves.columns, "at", "n")


def _climb(nodes: DataFrame, most: int, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes`` (grp, at, n, digest, carried columns) as arrays of
    up to eight slots, and the top node of each group. ``most`` is the largest group's size. A
    node that is alone in its group moves up as it is."""
    levels = []
    while not levels or most > 1:
        runs = kept(nodes.groupBy("grp", F.shiftright("at", 3).alias("run"), "n")
                    .agg(F.array_sort(F.collect_list(F.struct("at", "digest", *carried))).alias("slots")))
        levels.append(runs)
        joined = F.array_join(F.col("slots.digest"), "")
        nodes = runs.select("grp", F.col("run").alias("at"), F.shiftright(F.col("n") + 7, 3).alias("n"),
                            F.when(F.col("n") == 1, joined).otherwise(F.sha2(joined, 256)).alias("digest"))
        most, carried = (most + 7) >> 3, []
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, known: list[str]) -> DataFrame:
    """The nodes of the lowest level with their ``path``: for each level from there to the top
    the digests to the left and right of the way. ``tops`` has grp, path and the ``known``
    columns that all nodes of a group inherit."""
    above = tops.withColumn("run", F.lit(0).cast("long"))
    for runs in reversed(levels):
        slots = runs.join(above.drop("node"), ["grp", "run"]).select("*", F.posexplode("slots").alias("slot", "node"))
        digests = F.col("slots.digest")
        beside = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("slot")), "").alias("left"),
                          F.array_join(F.slice(digests, F.col("slot") + 2, F.lit(8)), "").alias("right"))
        path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
        above = slots.select("grp", F.col("node.at").alias("run"), path.alias("path"), *known, "node")
    return above


def manifest(rows: DataFrame, doc_id: str, group: str, digest: str) -> DataFrame:
    """``rows`` with their place in the manifest: ``subroot`` (of the group), ``root`` and ``path``,
    the sibling digests of each level from the leaf to the root as (left, right).

    ``digest`` is the rows' leaf digest in hex, see row_digest. Leaves of a group are ordered by
    id, those without one first; rows that repeat an id are leaves of their own, ordered by
    digest. Groups are ordered by name, the one without a name first. Other columns are kept,
    whatever their names. No rows give no rows.
    """
    label = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = kept(rows.select(label.alias("grp"), F.col(doc_id).cast("long").alias("id"), F.col(digest).alias("digest"),
                              F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")))
    placed = kept(_places(leaves).drop("id"))
    most = placed.agg(F.max("n")).first()[0] or 0
    levels, tops = _climb(placed, most, ["row"])
    groups = kept(global_index(tops.select(F.col("grp").alias("name"), "digest"), [F.col("name")]))
    count = groups.count()
    over, roots = _climb(groups.select(F.lit("").alias("grp"), F.col("_idx").alias("at"), F.lit(count).cast("long").alias("n"),
                                       "digest", "name"), count, ["name"])
    start = roots.select("grp", F.col("digest").alias("root"),
                         F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    subroots = _descend(over, start, ["root"]) \
        .select(F.col("node.name").alias("grp"), F.col("node.digest").alias("subroot"), "root", "path")
    return _descend(levels, subroots, ["subroot", "root"]).select("node.row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest for all sibling digests of a path."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf digest leads to by its path."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))
