"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target in words. A document of the source is then due ``target / size of
the source`` times: the whole part is taken for certain, and the rest is its inclusion
probability. The cube method turns the probabilities into yes or no while it keeps the
expected totals of words and of documents: it moves the probabilities of a few documents
at a time along a direction in which both totals stand still, until one of them reaches 0
or 1. What is left in the end is a landing problem of at most two documents a source.

The flight runs in blocks of bounded size, so a source that holds a third of all documents
is spread over many tasks. Each block leaves at most two documents undecided, and those
meet in the next round. Blocks, their order and the random draws follow from the document
ids and the seed, so every run gives the same sample.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracat.llm.frames import count_words, free_name, joinable, kept
from terracat.operators.paging import global_index

EPSILON = 1e-9


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: ``share`` times the total size, dealt
    by weight. Sources take the weights in turn, by code point, null last. No target exceeds
    ``most`` times the source's size; what is over goes to the other sources by weight."""
    ranked = global_index(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_idx") % len(weights) + 1).cast("int"))
    weighed = kept(ranked.select("source", "source_size", weight.alias("weight")))
    limit = most * F.col("source_size")
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, before = 0.0, -1.0
    while rate != before:  # each pass finds further sources at their limit, or ends
        full = limit <= rate * F.col("weight")
        held, free = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, rate = rate, max(rate, (total - (held or 0)) / free) if free else rate
    return weighed.select("source", "source_size", F.least(limit, rate * F.col("weight")).alias("target"))


def flight(units: list[list], draw: Random) -> None:
    """Decide all but two of ``units`` ([size, probability] each, changed in place), keeping
    the sums of probability and of size times probability."""
    pool: list[list] = []
    for unit in units:
        if not EPSILON < unit[1] < 1 - EPSILON:
            unit[1] = float(round(unit[1]))
            continue
        pool.append(unit)
        if len(pool) < 3:
            continue
        a, b, c = (u[0] for u in pool)
        _move(pool, (c - b, a - c, b - a) if a != b or b != c else (1.0, -1.0, 0.0), draw)
        pool = [u for u in pool if EPSILON < u[1] < 1 - EPSILON]


def _move(pool: list[list], way: tuple[float, ...], draw: Random) -> None:
    """Go along ``way`` or against it until a probability reaches 0 or 1; the odds keep every
    expected value."""
    ahead = min(((1 - u[1]) if w > 0 else u[1]) / abs(w) for u, w in zip(pool, way, strict=True) if w)
    back = min((u[1] if w > 0 else (1 - u[1])) / abs(w) for u, w in zip(pool, way, strict=True) if w)
    step = ahead if draw.random() * (ahead + back) < back else -back
    for u, w in zip(pool, way, strict=True):
        u[1] = min(1.0, max(0.0, u[1] + step * w))
        if u[1] < EPSILON or u[1] > 1 - EPSILON:
            u[1] = float(round(u[1]))


def land(units: list[list], draw: Random) -> None:
    """Decide the last few units: keep the document count as long as two are open, then toss."""
    while len(left := [u for u in units if EPSILON < u[1] < 1 - EPSILON]) > 1:
        _move(left[:2], (1.0, -1.0), draw)
    for u in left:
        u[1] = 1.0 if draw.random() < u[1] else 0.0


def _decider(seed: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The flight of one block, and the landing too in the last round."""
    def decide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True])
        units = group[["size", "chance"]].astype(float).to_numpy().tolist()
        draw = Random(f"{seed}/{level}/{group['source'].iloc[0]}/{group['block'].iloc[0]}")
        flight(units, draw)
        if last:
            land(units, draw)
        return group.assign(chance=[u[1] for u in units])[["doc_id", "source", "size", "chance"]]
    return decide


def balanced_sample(units: DataFrame, seed: int, block: int = 20_000) -> DataFrame:
    """(doc_id, taken) for ``units`` (doc_id, source, size, chance): ``taken`` is true with
    probability ``chance``, and the taken documents of each source have the expected number
    and words but for a last document or two.

    Long documents are decided first, so those left for the landing are short.
    """
    done: list[DataFrame] = []
    left, level = units.select("doc_id", "source", "size", "chance"), 0
    while True:
        counts = left.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("n"))
        last = (counts.agg(F.max("n")).first()[0] or 0) <= block
        parts = F.when(F.col("n") <= block, 0).otherwise(
            F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.ceil(F.col("n") / block)))
        dealt = left.join(joinable(counts), F.col("source").eqNullSafe(F.col("_source"))) \
            .select("doc_id", "source", "size", "chance", parts.cast("long").alias("block"))

        moved = kept(dealt.groupBy("source", "block").applyInPandas(_decider(seed, level, last), left.schema))
        settled = (F.col("chance") == 0) | (F.col("chance") == 1)
        done.append(moved.filter(settled).select("doc_id", (F.col("chance") == 1).alias("taken")))
        if last:
            break
        left, level = moved.filter(~settled), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document: ``size`` is its
    number of words and ``copies`` how often the mix takes it.

    Null and empty texts have size 0 and are drawn like others. A null source is a source of
    its own. Rows that repeat a doc_id are one document: their sizes add up, its source is
    the first by code point, and they are taken together. So are rows without a doc_id, which
    are drawn apart from the others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sized = kept(rows.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    due = sized.join(joinable(kept(targets.withColumnRenamed("source", "_source"))), F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("due", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .withColumn("whole", F.floor(F.col("due") + EPSILON)) \
        .withColumn("chance", F.greatest(F.lit(0.0), F.col("due") - F.col("whole")))
    taken = balanced_sample(due.filter(F.col("doc_id").isNotNull()), seed)
    alone = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) < F.col("chance")
    return due.join(taken, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("taken", alone).cast("int")).alias("copies"))


def apply_mix(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``mixed`` takes it; columns stay as they are."""
    key, times = free_name(docs, "mixed_id"), free_name(docs, "copies")
    chosen = mixed.filter("copies > 0").select(F.col("doc_id").alias(key), F.expr("sequence(1, cast(copies as int))").alias(times))
    return docs.join(joinable(kept(chosen)), F.col(doc_id).eqNullSafe(F.col(key))) \
        .select(*[F.col(c) for c in docs.columns], F.explode(times).alias(times)).select(*docs.columns)

