"""Documents whose sets of word shingles are nearly equal, joined by adaptive prefixes.

All shingles have one common order, rare ones first. If two sets are similar enough, their
first shingles in this order must meet: with a required overlap of ``o``, sets of ``n`` share
at least ``k`` of their first ``n - o + k`` shingles. So only these prefixes are compared.

``k`` is chosen for each document. A longer prefix costs more entries, but candidates must
then share more of them before they are verified. The estimated frequencies of a document's
next shingles tell how many candidates each choice leaves. Two documents are candidates if
they share as many prefix shingles as the smaller ``k`` of the two asks for.

Documents with equal sets are one node of the join. Most prefix shingles occur once, so one
shuffle drops them. What is left falls into groups of nodes that shared shingles connect. Versions
of one template share most of their shingles, and a pair for each of these would be many times
the pairs of nodes: such a group is compared as a whole. If it is large, short sketches of the sets
tell first which of its nodes can link at all, so that few sets must move. In a loose group
few nodes meet, so only those that do are compared: with a few common partners first, and then only
nodes that no link connects yet. This gives the same components.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracat.llm.components import components
from terracat.llm.frames import joinable, kept

#: Counters for the estimated frequencies: a table of fixed size, whatever the corpus holds.
COUNTERS = 1 << 20
PARTS = 16
#: Levels of frequency for each doubling.
LEVELS = 1024
#: The most prefix shingles that two documents must share.
MOST_MATCHES = 8
#: What verifying a pair costs for each shingle, in prefix entries.
VERIFY_COST = 0.05
#: Pairs for each prefix entry that are compared at once; beyond it, common partners come first.
PAIRS_PER_ENTRY = 4
#: Common partners of a shingle in one turn.
PARTNERS = 8
#: Unshared entries are looked for again until at least this share of the entries stays.
SETTLED = 0.8
#: A group is compared as a whole if its pairs of nodes are at most so many times the pairs for each shared shingle.
DENSE = 16
#: What comparing the whole sets of a pair costs, in meetings over a shared shingle.
PAIR_COST = 64
#: Shingles in a block of a group, where each node counts as some more.
BLOCK, NODE = 1_000_000, 1000
#: Every two blocks of a group with at most so many meet at once.
FEW = 4
#: So many times the shingles fit in a block of sketches.
SKETCHED = 8

_FACTORS = np.random.RandomState(7).randint(1, 2**62, 64).astype(np.uint64) * np.uint64(4) + np.uint64(3)
_U64 = np.dtype("<u8")
_BYTES = np.random.RandomState(8).randint(1, 2**62, 256).astype(_U64)
_IS_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base and of its inverse, two to the power of ``bits`` of each."""
    base, ones = 0x9E3779B97F4A7C15, np.ones(1 << bits, dtype=_U64)
    ones[1:] = base
    powers = np.multiply.accumulate(ones)
    ones[1:] = pow(base, -1, 1 << 64)
    return powers, np.multiply.accumulate(ones)


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, all of them at once: ASCII letters lower-cased, words
    split at ASCII white space. The bytes of a word are the digits of a number."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", dtype=np.uint8)
    inside = _IS_WORD[data]
    borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, end = borders[::2], borders[1::2]
    powers, inverse = _powers(max(17, len(data).bit_length()))
    sums = np.cumsum(_BYTES[data] * powers[:len(data)])
    found = (sums[end - 1] - sums[first - 1]) * inverse[first] + (end - first).astype(_U64)
    found = (found ^ (found >> np.uint64(32))) * _FACTORS[-1]
    return found ^ (found >> np.uint64(29))


def shingles_of(text: str | None, words: int) -> np.ndarray:
    """The shingles of ``text`` as 64-bit hashes, repeats included. A shorter text is one shingle,
    one without words has none."""
    hashes = _word_hashes(text or "")
    width = min(words, len(hashes))
    count = len(hashes) - width + 1 if width else 0
    total = np.full(count, width, dtype=_U64)
    for i in range(width):
        total += hashes[i:i + count] * _FACTORS[i]
    return total ^ (total >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The different shingles of ``text`` in ascending order."""
    found = np.sort(shingles_of(text, words))
    return found[np.concatenate((np.ones(min(1, len(found)), dtype=bool), found[1:] != found[:-1]))]


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) & (COUNTERS - 1)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """For each counter how often its shingles occur more than the average, over all documents, as
    a level on a logarithmic scale."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype="<i8")
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _slot(shingles_of(text, words)), 1)
        yield pd.DataFrame({"part": range(PARTS), "counts": [zlib.compress(c.astype("<i4").tobytes(), 1) for c in np.split(counts, PARTS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), dtype="<i4").astype("<i8")
        yield pd.DataFrame({"part": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInPandas(count, schema).repartition(PARTS, "part").mapInPandas(add, schema).collect()
    counts = np.concatenate([np.frombuffer(r.counts, dtype="<i8") for r in sorted(rows)] or [np.zeros(COUNTERS)])
    return np.minimum(np.log2(1 + np.maximum(counts - counts.mean(), 0)) * LEVELS, 65535).astype(np.uint16)


def choose_matches(others: np.ndarray, size: int, least: int) -> int:
    """How many prefix shingles candidates of a document must share. ``others`` estimates how many
    documents each shingle meets, rarest first; ``least`` is the prefix length for one match.
    At most a ``k``-th of the meetings can be candidates with ``k`` matches."""
    most = min(MOST_MATCHES, size - least + 1)
    meetings = np.cumsum(others[:least + most - 1])[least - 1:]
    return int(np.argmin(meetings * (1 + VERIFY_COST * size / np.arange(1, most + 1)))) + 1


def _prefixes(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(node, doc_id, label, size, matches, prefix) of every document: a digest of its set, the set's size,
    the matches it asks for, and its first shingles in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                size, matches, prefix = len(shingles), 0, b""
                if size:
                    level = shared.value[_slot(shingles)]
                    order = np.argsort(level, kind="stable")
                    least = size - (percent * size + 99) // 100 + 1
                    matches = choose_matches(2 ** (level[order[:least + MOST_MATCHES]] / LEVELS), size, least)
                    prefix = shingles[order[:least + matches - 1]].tobytes()
                rows.append((hashlib.md5(shingles.tobytes()).digest(), size, matches, prefix))
            yield pd.DataFrame(rows, columns=["label", "size", "matches", "prefix"]) \
                .assign(doc_id=batch["doc_id"].array, node=batch["node"].array)

    return docs.mapInPandas(cut, "label binary, size long, matches int, prefix binary, doc_id long, node long")


def sketch(shingles: np.ndarray) -> bytes:
    """Two to four bits for each of ``shingles``: whether an odd number of them falls on the bit.

    Every shingle that only one of two sets has changes one bit, so the sets differ in at least as many
    shingles as their sketches differ in bits."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    hits = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def _sets(texts: DataFrame, words: int, form: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> DataFrame:
    """(label, shingles) of whole texts, with the sets in the given ``form``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"label": [hashlib.md5(s.tobytes()).digest() for s in sets], "shingles": [form(s) for s in sets]})

    return texts.mapInPandas(pack, "label binary, shingles binary")


def _texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of ``rows`` that ``nodes`` stand for, and those of other rows with the same doc_id."""
    ids = joinable(nodes.select(F.col("least").alias("wanted_id")).distinct())
    return rows.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _unpacked(prefix: pd.Series) -> pd.Series:
    return prefix.map(lambda p: np.frombuffer(p, dtype="<i8"))


@F.pandas_udf(T.LongType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, dtype=_U64), np.frombuffer(b, dtype=_U64), assume_unique=True))
                      for a, b in zip(left, right, strict=True)], dtype="int64")


def _similar(overlap: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (one + other - overlap)


def _open_entries(entries: DataFrame) -> DataFrame:
    """The prefix entries (node, matches, place, shingle) that can still lead to a partner.

    A shingle that no other node's prefix has isn't shared. A node with fewer other shingles in
    its prefix than it and those that it meets ask for has no partner at all, so its entries go too, which
    may leave further shingles alone."""
    alike, inside = Window.partitionBy("shingle"), Window.partitionBy("node")
    before = None
    while True:
        shared = entries.withColumn("n", F.count(F.lit(1)).over(alike)).withColumn("asked", F.min("matches").over(alike)).filter("n > 1")
        entries = kept(shared.withColumn("n", F.count(F.lit(1)).over(inside)).withColumn("asked", F.min("asked").over(inside))
                       .filter("n >= asked").drop("n", "asked"))
        count = entries.count()
        if before is not None and count >= SETTLED * before or not count:
            return entries
        before = count


def _rated(groups: DataFrame, met: DataFrame) -> DataFrame:
    """``groups`` (node, group) with ``dense``: whether comparing all nodes of the group is no more work
    than comparing those that meet; ``met`` (group, met) has the number of these."""
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).cast("double").alias("n"))
    dense = sizes.join(met, "group").select("group", (F.col("n") * F.col("n") <= DENSE * F.col("met")).alias("dense"))
    return kept(groups.join(dense, "group"))


def _groups(entries: DataFrame) -> DataFrame:
    """(node, group, dense) of all nodes with ``entries``: nodes that shared shingles connect, directly or
    over others, are one group. They meet once for each shingle that they share."""
    links = entries.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("shingle")).alias("b"))
    groups = kept(components(links).withColumnRenamed("root", "group"))
    met = entries.join(groups, "node").groupBy("group", "shingle").agg(F.count(F.lit(1)).cast("double").alias("n")) \
        .groupBy("group").agg(F.sum(F.col("n") * F.col("n")).alias("met"))
    return _rated(groups, met)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of ``sets`` the first one that it is connected with by links, itself included."""
    sizes = np.array([len(s) for s in sets])
    _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
    first, root = np.cumsum(counts) - counts, np.arange(len(sets))
    for i, own in enumerate(np.split(code, np.cumsum(sizes)[:-1])):
        own = own[counts[own] > 1]
        met = counts[own]
        places = np.arange(met.sum()) + np.repeat(first[own] - np.cumsum(met) + met, met)
        overlap = np.bincount(owners[places], minlength=len(sets))
        near = root[100 * overlap >= percent * (sizes[i] + sizes - overlap)]
        if len(near) and (near != root[i]).any():
            near = np.append(near, root[i])
            root[np.isin(root, near)] = near.min()
    return root


def _folded(packed: bytes, width: int) -> np.ndarray:
    """A sketch as if it had been made with ``width`` bytes."""
    bits = np.frombuffer(packed, dtype=_U64)
    return np.bitwise_xor.reduce(bits.reshape(-1, width // 8))


def linkable(sketches: list[bytes], sizes: np.ndarray, roots: np.ndarray, percent: int) -> np.ndarray:
    """For each of the sets with these ``sketches`` one that it is connected with by pairs that may be links.
    Pairs with the same root are left out."""
    order = np.argsort(sizes, kind="stable")
    sizes, roots, family = sizes[order], roots[order], np.arange(len(order))
    widths, ends = np.array([len(sketches[i]) for i in order]), np.searchsorted(sizes, sizes * 100 // percent, "right")
    for width in np.unique(widths):
        first, last = np.searchsorted(widths, width), np.searchsorted(widths, width, "right")
        table = np.stack([_folded(sketches[i], width) for i in order[first:ends[last - 1]]])
        for i in range(first, last):
            others = slice(i + 1, ends[i])
            apart = np.bitwise_count(table[i + 1 - first:ends[i] - first] ^ table[i - first]).sum(axis=1, dtype=np.int64)
            near = family[others][(apart * (100 + percent) <= (100 - percent) * (sizes[i] + sizes[others])) & (roots[others] != roots[i])]
            if (near != family[i]).any():
                near = np.append(near, family[i])
                family[np.isin(family, near)] = near.min()
    found = np.empty_like(order)
    found[order] = order[family]
    return found


def _dealt(nodes: DataFrame, block: int, turn: int, whole: bool) -> DataFrame:
    """``nodes`` (node, size, group) cut into blocks, with the two blocks (one, two) that meet: every two of
    a group if they are few or if ``whole``, else each one only itself. Each ``turn`` mixes the nodes anew."""
    mixed = Window.partitionBy("group").orderBy(F.xxhash64("node", F.lit(turn)), "node")
    so_far = F.sum(F.col("size") + NODE).over(mixed.rowsBetween(Window.unboundedPreceding, 0))
    blocks = nodes.withColumn("one", F.floor(so_far / block))
    last = blocks.groupBy("group").agg(F.max("one").alias("last"))
    every = F.expr("filter(sequence(0L, last), x -> x <> one)")
    other = F.explode(F.when((F.col("last") > 0) & (F.lit(whole) | (F.col("last") < FEW)), every).otherwise(F.array("one")))
    return blocks.join(last, "group").withColumn("other", other) \
        .withColumns({"one": F.least("one", "other"), "two": F.greatest("one", "other")}).drop("last", "other")


def _compared(dealt: DataFrame, connect: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """(a, b) for nodes that ``connect`` finds connected, called with all rows of two blocks that meet."""
    key = ["group", "one", "two"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            rows = rest if batch is None else pd.concat([rest, batch])
            if rows is None:
                continue
            parts = [part for _, part in rows.groupby(key, sort=False)]
            rest = parts.pop() if parts and batch is not None else None  # may go on in the next batch
            for part in parts:
                same = part.drop_duplicates("node")
                found = same["node"].to_numpy()
                root = found[connect(same)]
                yield pd.DataFrame({"a": found, "b": root})[found != root]

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a long, b long")


def _by_total(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` of groups with few blocks, and those of larger ones."""
    total = nodes.groupBy("group").agg(F.sum(F.col("size") + NODE).alias("total"))
    nodes = kept(nodes.join(total, "group"))
    few = F.col("total") < FEW * BLOCK
    return nodes.filter(few).drop("total"), nodes.filter(~few).drop("total")


def _dense_links(nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) that connect the same ``nodes`` (node, label, least, size, group) of each group as all its links do.

    A group with few blocks is compared in one go. Sketches split a larger one into families that
    no link connects. A family that is still too large is first compared within its blocks only; what these
    connect needs no further comparison, so the next turn has few nodes left. Only if a turn
    connects little, every two blocks meet."""

    def links_of(some: DataFrame, turn: int = 0, whole: bool = False) -> DataFrame:
        dealt = _dealt(some, BLOCK, turn, whole).select("node", "label", "group", "one", "two")
        return kept(_compared(_sets(_texts(rows, some), words).join(dealt, "label").drop("label"),
                              lambda part: linked([np.frombuffer(s, dtype=_U64) for s in part["shingles"]], percent)))

    small, rest = _by_total(nodes)
    links = links_of(small)
    if not rest.take(1):
        return links
    sketches = kept(_sets(_texts(rows, rest), words, sketch).join(rest.select("node", "label"), "label").drop("label").dropDuplicates(["node"]))
    rest, turn, before, whole = rest.withColumn("root", F.col("node")), 0, None, False
    while True:
        families = components(_compared(_dealt(rest, SKETCHED * BLOCK, turn, True).join(sketches, "node"),
                                        lambda part: linkable(list(part["shingles"]), part["size"].to_numpy(), part["root"].to_numpy(), percent)))
        small, large = _by_total(rest.drop("group", "root").join(families.withColumnRenamed("root", "group"), "node"))
        links = links.union(links_of(small.union(large), turn, whole))
        if whole or not large.take(1):
            return links
        rest = kept(_roots(large, components(links)))
        count = rest.select("root").distinct().count()
        turn, whole, before = turn + 1, before is not None and count > SETTLED * before, count


def _candidates(entries: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """(a, b) of ``entries`` and ``others`` that share enough prefix shingles.

    All common shingles up to the end of the prefix that ends first are known. The rest of that
    document must make up for what the required overlap lacks; the more matches it asks for, the
    shorter is this rest and the more must have been shared before. A single shared shingle only
    counts if its places leave room for the required overlap."""
    fields = ("node", "size", "matches", "place", "before", "root")
    one, two = (side.select("shingle", *[F.col(c).alias(f"{c}_{end}") for c in fields]) for side, end in ((entries, "a"), (others, "b")))
    sizes = F.col("size_a") + F.col("size_b")
    required = F.ceil(percent * sizes / (100 + percent))
    room = F.least("before_a", "before_b") + F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    rest = F.greatest(*[F.ceil(percent * F.col(f"size_{end}") / 100) - F.col(f"matches_{end}") for end in "ab"])
    return one.join(two, (one["shingle"] == two["shingle"]) & (F.col("root_a") != F.col("root_b"))
                    & (room >= required)) \
        .groupBy(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")) \
        .agg(F.count_distinct(one["shingle"]).alias("shared"), F.min(required - rest).alias("asked")) \
        .filter("shared >= asked").select("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) that connect the same ``nodes`` as those of ``pairs`` whose whole sets are similar enough.
    Only sets of nodes in pairs are made; where most nodes of a group are paired, the group is compared as a whole."""
    pairs = kept(pairs)
    groups = kept(components(pairs).withColumnRenamed("root", "group"))
    met = pairs.join(groups, F.col("a") == F.col("node")).groupBy("group").agg((2 * PAIR_COST * F.count(F.lit(1))).alias("met"))
    paired = kept(nodes.select("node", "label", "least", "size").join(_rated(groups, met), "node"))
    links = _dense_links(paired.filter("dense"), rows, words, percent)
    loose = paired.filter("not dense")
    if not loose.take(1):
        return links
    sets = kept(_sets(_texts(rows, loose), words).join(loose.select("node", "label", "size"), "label").drop("label").dropDuplicates(["node"]))
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"), F.col("size").alias("size_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"), F.col("size").alias("size_b"))
    return pairs.join(one.hint("merge"), "a").join(two.hint("merge"), "b").withColumn("overlap", _overlap("left", "right")) \
        .filter(_similar(F.col("overlap"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b").union(links)


def _roots(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    """``entries``, or other rows with a node, with ``root``: the component of their node by the links found so far."""
    if links is None:
        return entries.withColumn("root", F.col("node"))
    return entries.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _connect(entries: DataFrame, nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root) of all ``nodes`` with links, from their prefix ``entries`` and the texts in ``rows``."""
    total, turn, before, found, groups = entries.count(), 0, None, None, None
    while True:
        rooted = kept(_roots(entries, groups))
        alone = rooted.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
        apart = alone.groupBy("shingle").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")) \
            .filter("pairs > 0")
        rest = rooted.join(apart.select("shingle"), "shingle")
        pairs = apart.agg(F.sum("pairs")).first()[0] or 0
        if pairs <= PAIRS_PER_ENTRY * total or before and pairs > SETTLED * before:
            break
        turn, before = turn + 1, pairs
        drawn = Window.partitionBy("shingle").orderBy(F.xxhash64("node", F.lit(turn)))
        partners = rest.withColumn("rank", F.row_number().over(drawn)).filter(F.col("rank") <= PARTNERS).drop("rank")
        links = kept(_verified(_candidates(rest, partners, percent), nodes, rows, words, percent))
        found = links if found is None else found.union(links)
        groups = kept(components(found))
    links = _verified(_candidates(rest, rest.filter(F.lit(True)), percent), nodes, rows, words, percent)
    return components(links if found is None else found.union(links))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``. Rows link when the sets of their
    ``words``-word shingles share at least ``percent`` per cent of their union; ``component_id``
    is the smallest doc_id that can be reached over links, the row's own included.

    Null texts and texts without words have no shingles and link with nothing. Rows that repeat
    a doc_id are answered one by one. No rows give no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    labelled = kept(_prefixes(rows.withColumn("node", F.monotonically_increasing_id()), words, percent, _frequencies(rows, words)))
    nodes = kept(labelled.filter("size > 0").groupBy("label")
                 .agg(F.min("node").alias("node"), F.min("doc_id").alias("least"), F.any_value("size").alias("size")))
    entries = _open_entries(labelled.select("node", "matches", "prefix").join(nodes.select("node"), "node", "left_semi")
                            .select("node", "matches", F.posexplode(_unpacked("prefix")).alias("place", "shingle")))
    wanted = kept(nodes.join(_groups(entries), "node"))
    dense, loose = wanted.filter("dense"), wanted.filter("not dense")
    links = kept(_dense_links(dense, rows, words, percent))
    if loose.take(1):
        before = F.row_number().over(Window.partitionBy("node").orderBy("place")) - 1
        links = links.union(_connect(kept(entries.join(loose.select("node", "size"), "node").withColumn("before", before)),
                                     loose, rows, words, percent))
    grouped = nodes.join(components(links), "node", "left").select("label", "least", F.coalesce("root", "node").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = grouped.join(ids, "root").select("label", "component_id")
    return labelled.join(found, "label", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
