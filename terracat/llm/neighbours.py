"""Nearest neighbours by inner product with multi-index hashing.

Vectors get binary codes: the signs after a rotation learned on a bounded sample, so that
signs lose as little as possible. A code is split into bytes and every byte has an index of
its own. Two codes within a Hamming radius agree closely in at least one byte (pigeonhole),
so probing each index for near values meets every code within the radius. What is met is
checked against the radius, and the inner products of the original vectors rank the rest.

The radius is learned too: it covers nearly all true neighbours within the sample. A query
that meets fewer candidates than it needs widens its radius until it has them.

Queries and vectors are dealt into blocks of bounded size, and each task holds the indexes
of one block of vectors and answers one block of queries; the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.llm.frames import kept

_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


@dataclass(frozen=True)
class Codes:
    """Rotations (one for every ``dim`` bits), the longest vector length and the radius."""

    rotations: list[np.ndarray]
    longest: float
    radius: int

    def encode(self, x: np.ndarray, stored: bool) -> np.ndarray:
        """Codes as rows of bytes. Stored vectors are lengthened to one common length in an extra
        dimension, which makes the largest inner product the smallest angle."""
        rest = np.sqrt(np.maximum(0, self.longest**2 - (x * x).sum(1))) if stored else np.zeros(len(x))
        full = np.column_stack([x, rest])
        return np.packbits(np.hstack([full @ r > 0 for r in self.rotations]), axis=1)


def _rotation(x: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Principal axes turned so that the signs lie close to the values."""
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :bits]
    z = x @ axes
    turn = np.linalg.qr(np.random.RandomState(seed).randn(z.shape[1], z.shape[1]))[0]
    for _ in range(30):
        u, _s, v = np.linalg.svd(np.sign(z @ turn).T @ z)
        turn = (u @ v).T
    return axes @ turn


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    good = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda v: v != 0), F.lit(False))


def learn(vectors: DataFrame, k: int, sample: int = 4000, tables: int = 2, cover: float = 0.98, seed: int = 42) -> Codes:
    """Learn codes on the ``sample`` vectors (columns vec_id, v) with the smallest id hashes."""
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample).collect()
    x = np.array([r.v for r in rows], dtype=np.float64)
    longest = float(vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, v: a + v * v))).first()[0]) ** 0.5
    full = np.column_stack([x, np.sqrt(np.maximum(0, longest**2 - (x * x).sum(1)))])
    bits = max(8, x.shape[1] // 8 * 8)
    codes = Codes([_pad(_rotation(full, bits, seed + i), bits) for i in range(tables)], longest, 0)
    asked, stored = codes.encode(x[:500], False), codes.encode(x, True)
    far = []
    for i in range(len(asked)):
        score = x @ x[i]
        score[i] = -np.inf
        best = np.argpartition(-score, min(k, len(x) - 1))[:k] if len(x) > k else np.flatnonzero(score > -np.inf)
        far.append(np.bitwise_count(stored[best] ^ asked[i]).sum(1))
    radius = int(np.quantile(np.concatenate(far), cover)) if len(x) > 1 else 0
    return Codes(codes.rotations, longest, radius)


def _pad(rotation: np.ndarray, bits: int) -> np.ndarray:
    """Zero columns up to ``bits``, for vectors with fewer dimensions than a byte has bits."""
    return np.pad(rotation, ((0, 0), (0, bits - rotation.shape[1])))


class ByteIndexes:
    """One index for each byte of the codes: the rows that have a value, value by value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.bytes = codes, codes.shape[1]
        keys = (codes + 256 * np.arange(self.bytes)).T.ravel()
        order = np.argsort(keys, kind="stable")
        self.rows = order % len(codes)
        self.starts = np.searchsorted(keys[order], np.arange(256 * self.bytes + 1))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows whose code is at most ``radius`` bits away from ``code``."""
        share, rest = divmod(radius, self.bytes)
        reach = np.full(self.bytes, share - 1)
        reach[:rest + 1] = share  # otherwise all bytes together would be further than the radius
        probes = np.flatnonzero((_APART[code] <= reach[:, None]).ravel())
        first, size = self.starts[probes], self.starts[probes + 1] - self.starts[probes]
        met = np.zeros(len(self.codes), dtype=bool)
        met[self.rows[np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def _searcher(codes: Codes, k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asked, stored = cell[cell["asks"]], cell[~cell["asks"]]
        out: list[tuple] = []
        if len(asked) and len(stored):
            ids, x = stored["vec_id"].to_numpy(), np.stack(stored["v"].to_numpy()).astype(np.float64)
            q = np.stack(asked["v"].to_numpy()).astype(np.float64)
            longest = np.linalg.norm(x, axis=1).max()
            indexes, wanted = ByteIndexes(codes.encode(x, True)), codes.encode(q, False)
            for own, vector, code in zip(asked["vec_id"].to_numpy(), q, wanted, strict=True):
                need, radius = min(k, len(ids) - int((ids == own).any())), codes.radius
                while True:
                    rows = indexes.within(code, radius)
                    rows = rows[ids[rows] != own]
                    if len(rows) >= need:
                        break
                    radius += max(1, indexes.bytes // 4)
                about = x[rows] @ vector
                if len(rows) > k:  # a matrix product may round equal vectors differently, so near ties stay for now
                    least = np.partition(about, -k)[-k]
                    rows = rows[about >= least - 1e-9 * np.linalg.norm(vector) * longest]
                score = (x[rows] * vector).sum(axis=1)
                best = np.lexsort((ids[rows], -score))[:k]
                out += zip([own] * len(best), ids[rows[best]], score[best], strict=True)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            block: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` rows of ``vectors``
    with the largest inner product, but for the row with the query's own id; ties go to the
    smaller id.

    Vectors that are null, zero, or hold null or non-finite components take no part. Those of
    each length are searched among themselves. Without vectors there is no result. Rows that
    repeat an id count once, with their first vector in order.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(usable(F.col(vector))).groupBy(F.col(vec_id).cast("long").alias("vec_id")) \
            .agg(F.min(F.col(vector).cast("array<double>")).alias("v"))

    stored = kept(clean(vectors))
    asked = kept(clean(queries))
    lengths = stored.groupBy(F.size("v").alias("n")).count().join(asked.select(F.size("v").alias("n")).distinct(), "n")
    found = [_nearest_of_length(stored.filter(F.size("v") == n), asked.filter(F.size("v") == n), count, k, block)
             for n, count in lengths.collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found)


def _nearest_of_length(stored: DataFrame, asked: DataFrame, count: int, k: int, block: int) -> DataFrame:
    """The result of nearest for clean vectors of one length, ``count`` of them stored."""
    codes = learn(stored, k)
    stored_blocks, asked_blocks = -(-count // block), max(1, -(-asked.count() // (4 * block)))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, asks: bool) -> DataFrame:
        return df.select("vec_id", "v", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")).alias(other))

    cells = dealt(stored, "s", stored_blocks, "a", asked_blocks, False) \
        .unionByName(dealt(asked, "a", asked_blocks, "s", stored_blocks, True))
    found = cells.groupBy("s", "a").applyInPandas(_searcher(codes, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
