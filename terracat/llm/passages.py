"""Passages that repeat anywhere in the corpus, found by sorting suffixes.

A byte is removed if it lies in a string of ``length`` bytes that also starts somewhere else.
Sorting every suffix of the corpus would find these strings; this module sorts only the
suffixes that can have a partner.

1. Every window of ``length`` bytes is assigned to its anchor, the short string inside it
   with the smallest hash. Equal windows have equal anchors at the same place, so a window
   whose anchor occurs once is unique. Consecutive windows with one anchor form a run.
2. A run that occurs twice as a whole repeats in all its windows. What is left are runs that
   share their anchor with different runs.
3. Those runs are grouped by anchor, and the suffixes at their window starts are sorted
   deep-shallow: multikey quicksort up to a shallow depth, then blind tries for the groups
   whose members still agree. A trie looks at the bytes where its members part and skips
   what they share. Suffixes that never part within ``length`` bytes are repeats.

Both sorts treat all groups of a batch at once, as arrays. Equal runs are represented once,
so exact copies of a document cost the sort nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracat.llm.frames import joinable, kept

STRIDE = 1 << 20
PLACE_BITS = 22
SHALLOW = 16
BATCH = 4000
SORTED = 200_000
_BASE = 0x9E3779B97F4A7C15
_BYTE_STEPS = np.array([1 << 8 * i for i in range(1, 8)], dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, and a number for each byte."""
    inverse = pow(_BASE, -1, 1 << 64)
    numbers = np.random.RandomState(1).randint(1, 2**63 - 1, 256).astype(np.uint64)
    return (np.cumprod(np.full(size, _BASE, dtype=np.uint64)), np.cumprod(np.full(size, inverse, dtype=np.uint64)), numbers)


def _stirred(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def runs(data: bytes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(start, windows, ahead, anchor hash, run hash) of each run of windows of ``data`` with one
    anchor; ``ahead`` is how far the anchor lies behind the first window's start."""
    found = []
    for at in range(0, max(0, len(data) - length + 1), STRIDE):
        c = np.frombuffer(data[at:at + STRIDE + length - 1], dtype=np.uint8)
        power, inverse, numbers = _powers(STRIDE + length)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(numbers[c] * power[:len(c)], dtype=np.uint64)))
        h = _stirred((sums[anchor:] - sums[:-anchor]) * inverse[:len(c) - anchor + 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        place = (_least((h & ~low) | np.arange(len(h), dtype=np.uint64), length - anchor + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        count = np.diff(np.append(first, len(place)))
        ahead = place[first] - first
        whole = _stirred((sums[first + count + length - 1] - sums[first]) * inverse[first] + (ahead << 8 | count).astype(np.uint64))
        found.append((first + at, count, ahead, h[place[first]].view(np.int64), whole.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else tuple(np.zeros(0, np.int64) for _ in range(5))


def _runs_of(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch.iloc[i:i + 500]
                each = [runs((t or "").encode("utf-8", "replace"), length, anchor) for t in some["text"]]
                start, count, ahead, key, whole = (np.concatenate(x) for x in zip(*each, strict=True))
                yield pd.DataFrame({"doc_id": np.repeat(some["doc_id"].to_numpy(), [len(x[0]) for x in each]),
                                    "spot": start << 16 | ahead << 8 | count, "anchor": key, "whole": whole})

    return docs.mapInPandas(scan, "doc_id long, spot long, anchor long, whole long")


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, 8)[at]).view(">u8").ravel().astype(np.uint64)


def _regroup(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by group and key: the order, and the groups of equal pairs in that order."""
    order = np.lexsort((key, group))
    g, k = group[order], key[order]
    return order, np.cumsum(np.concatenate(([False], (g[1:] != g[:-1]) | (k[1:] != k[:-1]))))[:len(g)]


def repeated_suffixes(text: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes of ``text`` starting ``at`` agree for ``length`` bytes with another
    suffix of their ``group``."""
    out, index = np.zeros(len(at), dtype=bool), np.arange(len(at))

    def shared(order: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        many = np.bincount(new)[new] > 1  # a suffix alone in its group is in place
        return index[order[many]], new[many]

    for depth in range(0, min(SHALLOW, length - 7), 8):  # multikey quicksort, eight bytes a key
        index, group = shared(*_regroup(group, _words(text, at[index] + depth)))
    steps = np.append(np.arange(0, length - 8, 8), length - 8)
    while len(index):  # blind tries, one level of branches a round
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        size = np.diff(np.append(first, len(group)))
        head, depth = np.repeat(index[first], size), np.full(len(index), length)
        open_ = np.arange(len(index))
        for step in steps:
            differ = _words(text, at[index[open_]] + step) ^ _words(text, at[head[open_]] + step)
            parted = differ != 0
            depth[open_[parted]] = step + 7 - np.searchsorted(_BYTE_STEPS, differ[parted], side="right")
            open_ = open_[~parted]
        branch = np.minimum.reduceat(depth, first)
        equal = np.repeat(branch == length, size)
        out[index[equal]] = True
        index, group, branch = index[~equal], group[~equal], np.repeat(branch, size)[~equal]
        if len(index):
            index, group = shared(*_regroup(group, text[at[index] + branch]))
    return out


def _sorter(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """mapInPandas body over runs in the order of their anchors: the spans that repeat."""
    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        data = rows["bytes"].to_numpy()
        spot = rows["spot"].to_numpy()
        count, ahead = spot & 255, spot >> 8 & 255
        text = np.frombuffer(b"".join(data), dtype=np.uint8)
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        begin, family = np.cumsum(sizes) - sizes, pd.factorize(rows["anchor"])[0]
        cuts = np.cumsum(count)
        owner = np.repeat(np.arange(len(rows)), count)
        turn = np.arange(cuts[-1]) - np.repeat(cuts - count, count)
        # Equal windows have the anchor at the same distance, so that sorts ahead of the bytes.
        distance = ahead[owner] - turn
        kind = family[owner] * 256 + distance
        order = np.argsort(kind, kind="stable")
        marks = np.zeros(len(owner), dtype=bool)
        edges = np.flatnonzero(np.concatenate(([True], np.diff(kind[order]) != 0, [True])))
        low = 0
        while low < len(edges) - 1:
            high = max(low + 1, int(np.searchsorted(edges, edges[low] + SORTED, side="right")) - 1)
            some = order[edges[low]:edges[high]]
            marks[some] = repeated_suffixes(text, begin[owner[some]] + turn[some], kind[some], length)
            low = high
        repeated = np.flatnonzero(marks)
        if not len(repeated):
            return pd.DataFrame({"doc_id": [], "first": [], "last": []}).astype("int64")
        opens = np.concatenate(([True], (np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0)))
        closes = np.append(opens[1:], True)
        a, b = repeated[opens], repeated[closes]
        start = (spot >> 16)[owner[a]]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[a]], "first": start + turn[a], "last": start + turn[b] + length})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.iloc[i:i + BATCH]
                if waiting and part["anchor"].iloc[0] != part["anchor"].iloc[-1]:
                    whole = part["anchor"] != part["anchor"].iloc[-1]  # the last anchor may go on
                    yield resolve(pd.concat([*waiting, part[whole]], ignore_index=True))
                    waiting, part = [], part[~whole]
                waiting.append(part)
        if waiting:
            yield resolve(pd.concat(waiting, ignore_index=True))

    return walk


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run in ``spots``."""
    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows: list[tuple] = []
                for doc_id, text, spots in batch.iloc[i:i + 500][["doc_id", "text", "spots"]].itertuples(index=False, name=None):
                    data = (text or "").encode("utf-8", "replace")
                    for spot in spots:
                        start, count = spot["spot"] >> 16, spot["spot"] & 255
                        piece = data[start:start + count + length - 1]
                        if len(piece) == count + length - 1:
                            rows.append((doc_id, spot["spot"], spot["anchor"], piece))
                yield pd.DataFrame(rows, columns=["doc_id", "spot", "anchor", "bytes"])

    return docs.mapInPandas(take, "doc_id long, spot long, anchor long, bytes binary")


def without_spans(text: str | None, spans: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    """Number of bytes, of removed bytes and of removed runs, and the bytes that stay."""
    data = (text or "").encode("utf-8", "replace")
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    if len(spans):
        first, last = np.minimum(np.array(spans, dtype=np.int64), len(data)).T
        np.add.at(edge, first, 1)
        np.add.at(edge, last, -1)
    gone = np.cumsum(edge)[:-1] > 0
    removed_runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return len(data), int(gone.sum()), removed_runs, np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()


def _whole_copies(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, leads) of the texts of at least ``length`` bytes that occur more than once."""
    long_ones = docs.filter(F.octet_length("text") >= length).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    digests = kept(long_ones)
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("lead"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return kept(digests.join(groups, "digest").select("doc_id", (F.col("doc_id") == F.col("lead")).alias("leads")))


def repeated_spans(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """(doc_id, first, last) byte ranges, end excluded, that together cover what repeats; they may
    end behind the text. ``docs`` has doc_id and text.

    Of texts that repeat as a whole, only one takes part in the search for further partners.
    """
    copies = _whole_copies(docs, length)
    single = docs.join(joinable(copies.filter(~F.col("leads")).select("doc_id")), "doc_id", "left_anti")
    near, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    met = kept(_runs_of(single, length, anchor)
               .withColumn("all", F.count(F.lit(1)).over(near)).withColumn("mixed", F.min("whole").over(near) != F.max("whole").over(near))
               .filter("all > 1").withColumn("n", F.count(F.lit(1)).over(same)).withColumn("lead", F.min("doc_id").over(same))
               .select("doc_id", "spot", "anchor", "mixed", (F.col("n") > 1).alias("certain"), (F.col("doc_id") == F.col("lead")).alias("leads")))
    start = F.shiftright("spot", 16)
    certain = met.filter("certain").select("doc_id", start.alias("first"), (start + F.col("spot").bitwiseAND(F.lit(255)) + length - 1).alias("last"))
    spots = met.filter("mixed and leads").groupBy("doc_id").agg(F.collect_list(F.struct("spot", "anchor")).alias("spots"))
    pieces = _cut(docs.join(spots, "doc_id"), length)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = pieces.repartition(parts, "anchor").sortWithinPartitions("anchor")
    sorted_out = ordered.mapInPandas(_sorter(length), "doc_id long, first long, last long")
    return certain.union(sorted_out).union(copies.select("doc_id", F.lit(0).cast("long"), F.lit(1 << 62)))


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with a ``key`` for each different row: the doc_id where no other row
    has it, else a number of its own below all ids. Equal rows share one."""
    repeated = kept(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null")
                    .select(F.col("doc_id").alias("other_id")))
    if not repeated.take(1):
        return docs.withColumn("key", F.col("doc_id"))
    digest = F.sha2("text", 256)
    odd = kept(docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("other_id"))).select("other_id", digest.alias("digest")).distinct())
    odd = odd.withColumn("own", F.lit(-(1 << 63)) + F.monotonically_increasing_id())
    return docs.join(joinable(odd), F.col("doc_id").eqNullSafe(F.col("other_id")) & digest.eqNullSafe(F.col("digest")), "left") \
        .select("doc_id", "text", F.coalesce("own", "doc_id").alias("key"))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, anchor: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_bytes) for every row of ``docs``.

    A null text counts as empty. Matches never cross documents, and all strings are judged on
    the input. Rows that repeat a doc_id, or have none, are documents of their own. ``length`` is
    at most 255, and ids are above -2**62.
    """
    source = _with_keys(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))
    spans = repeated_spans(source.select(F.col("key").alias("doc_id"), "text"), length, anchor).groupBy(F.col("doc_id").alias("key")).agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
    def rest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for t, some in zip(texts, ranges, strict=True):
            size, removed, count, left = without_spans(t, [(r["first"], r["last"]) for r in some] if some is not None else [])
            rows.append((size, removed, count, hashlib.sha256(left).hexdigest(), left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])

    return source.join(spans, "key", "left").select("doc_id", rest("text", "spans").alias("r")) \
        .select("doc_id", "r.*")
