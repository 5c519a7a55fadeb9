"""A prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

A node stands for the first turns of one or more conversations; two conversations share a
node when these turns are equal in role and text. Comparing all turns of all conversations
would be wasteful where long openings are copied whole, so turns are first compared by blocks
of fixed length:

1. Every turn has a digest that depends on its place. The digest of an opening is the
   exclusive or of its turns' digests, so digests of blocks add up to those of openings.
2. Conversations that reach a block over the same opening are siblings there. If their blocks
   are equal too, the whole block is a single path: its nodes are read off one sibling.
3. Only where the blocks of siblings differ are the openings within the block compared turn
   by turn.

A node is known by its depth and its smallest member. Nodes with one smallest member follow
each other down the tree as a chain that ends with that conversation, so figures of subtrees
are running totals over chains, plus what hangs on them, and no step goes down the tree level
by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracat.llm.frames import kept
from terracat.llm.running import totals_before
from terracat.operators.paging import group_positions

BLOCK = 4
#: Members whose ids agree but for this many bits are joined to one text before they are hashed.
ID_BITS = 10


def number_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text) of all turns, ``depth`` counted from 1 in the order of
    ``turn``, those without one first. Null role and text become empty; turns that share a
    number are ordered by role and text; turns without a conv_id are left out."""
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    placed = group_positions(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()])
    return placed.select("conv_id", (F.col("_pos") + 1).alias("depth"), "role", "text")


def _steps(turns: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` (conv_id, depth, n_convs, n_bytes) below the root, and ``places`` (member,
    depth, conv_id): the node of each member at the last turn of each block that siblings
    share, and at every turn of the other blocks."""
    content = ("depth", "role", "text")
    tagged = kept(turns.select(F.col("conv_id").alias("member"), "depth", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.floor((F.col("depth") - 1) / block).alias("block"),
                               F.xxhash64(F.lit(1), *content).alias("a"), F.xxhash64(F.lit(2), *content).alias("b")))
    blocks = kept(tagged.groupBy("member", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                                                        F.max("depth").alias("last")))
    reached = totals_before(blocks, "member", "block", ["a", "b"], F.bit_xor)
    ends = F.struct("a", "b", "last")
    siblings = reached.groupBy("block", "a_before", "b_before").agg(
        F.min("member").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), (F.min(ends) == F.max(ends)).alias("alike"))
    met = kept(reached.join(siblings, ["block", "a_before", "b_before"]).drop("a", "b"))

    single = met.filter("alike and member = conv_id").select("member", "block", "n_convs")
    shared = tagged.join(single, ["member", "block"]).select(F.col("member").alias("conv_id"), "depth", "n_convs", "n_bytes")
    inside = Window.partitionBy("member", "block").orderBy("depth")
    opened = tagged.join(met.filter("not alike").select("member", "block", "a_before", "b_before"), ["member", "block"]) \
        .select("member", "depth", "n_bytes", *[F.bit_xor(c).over(inside).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"])
    opened = kept(opened)
    apart = kept(opened.groupBy("depth", "a", "b").agg(F.min("member").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                                       F.max("n_bytes").alias("n_bytes")))
    nodes = shared.union(apart.select("conv_id", "depth", "n_convs", "n_bytes"))
    places = opened.join(apart.select("depth", "a", "b", "conv_id"), ["depth", "a", "b"]).select("member", "depth", "conv_id") \
        .union(met.filter("alike").select("member", F.col("last").alias("depth"), "conv_id"))
    return nodes, places


def _hash_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's member lists, comma-joined; the lists of a node come in a row."""
    node, state = None, None
    for batch in batches:
        done = []
        for conv_id, depth, members in zip(batch["conv_id"], batch["depth"], batch["members"], strict=True):
            if node != (conv_id, depth):
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(members.encode())
            else:
                state.update(b"," + members.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def _member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) from (member, conv_id, depth), where each member ends. Ids
    are joined to lists of bounded length first, which then pass through the hash in order."""
    ids = F.array_sort(F.collect_list("member"))
    lists = ends.groupBy("conv_id", "depth", F.shiftright("member", ID_BITS).alias("part")).agg(F.array_join(ids, ",").alias("members"))
    return lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part") \
        .mapInPandas(_hash_members, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per node: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256).

    ``turns`` has (conv_id, depth, role, text) as number_turns returns them, without nulls;
    ``members`` the conv_id of every conversation, also of those without a turn. ``conv_id`` is
    the node's smallest member and ``n_convs`` their number; the root has depth 0 and no parent.
    ``saved_tokens`` is what a cache of the subtree saves: for each node its last text's bytes
    times its members but one. ``ends_sha256`` is the digest of the members that end at the
    node, in ascending order and joined by commas. No members give no rows.
    """
    everyone = kept(members.select(F.col("conv_id").cast("long").alias("member")).filter("member is not null").distinct())
    count, first = everyone.agg(F.count(F.lit(1)), F.min("member")).first()
    below, places = _steps(turns, block)
    root = everyone.limit(1).select(F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
                                    F.lit(count).alias("n_convs"), F.lit(0).cast("long").alias("n_bytes"))
    nodes = kept(below.union(root))
    top = everyone.select("member", F.lit(0).cast("long").alias("depth"), F.lit(first).cast("long").alias("conv_id"))
    # Where each member's way leaves each chain that it follows; its own chain is left at its end.
    left = kept(places.union(top).groupBy("member", "conv_id").agg(F.max("depth").alias("depth")))
    ends = left.groupBy("member").agg(F.max(F.struct("depth", "conv_id")).alias("end")).select("member", "end.conv_id", "end.depth")
    chains = left.filter("member = conv_id").select("member", F.col("depth").alias("last"))
    ways = left.filter("member <> conv_id").join(chains.select("member"), "member", "left_semi")
    hooks = kept(ways.groupBy("member").agg(F.max(F.struct("depth", "conv_id")).alias("hook"))
                 .select("member", F.col("hook.conv_id").alias("hook_id"), F.col("hook.depth").alias("hook_depth")))
    hung = hooks.groupBy(F.col("hook_id").alias("conv_id"), F.col("hook_depth").alias("depth")).agg(F.count(F.lit(1)).alias("hung"))

    own = kept(nodes.join(hung, ["conv_id", "depth"], "left")
               .join(chains.select(F.col("member").alias("conv_id"), "last"), "conv_id")
               .join(hooks.withColumnRenamed("member", "conv_id"), "conv_id", "left")
               .withColumn("hung", F.coalesce("hung", F.lit(0)))
               .withColumn("n_children", F.col("hung") + (F.col("depth") < F.col("last")).cast("long"))
               .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
               .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")))
    totals = own.groupBy(F.col("conv_id").alias("member")).agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saving"))
    given = ways.join(totals, "member").groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saving").alias("saving"))
    summed = kept(own.join(given, ["conv_id", "depth"], "left")
                  .withColumn("leaf", F.col("leaf") + F.coalesce("leaves", F.lit(0)))
                  .withColumn("saved", F.col("saved") + F.coalesce("saving", F.lit(0)))
                  .withColumn("upward", -F.col("depth")))
    whole = totals_before(summed, "conv_id", "upward", ["leaf", "saved"])
    parent = F.when(F.col("depth") > F.coalesce(F.col("hook_depth") + 1, F.lit(0)), F.col("conv_id")).otherwise(F.col("hook_id"))
    return whole.join(_member_digests(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaf") + F.col("leaf_before")).alias("n_leaves"), (F.col("saved") + F.col("saved_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
