"""Greedy size-bounded chunking of an ordered table, computed in parallel.

Rows in a total order are packed greedily: a row starts a new chunk when
adding it would push the current chunk over the byte budget (a row larger than
the budget therefore gets a chunk of its own). Done naively this is one
sequential scan. Here the ordered rows are range-partitioned and each
partition summarises how it transforms the state carried into it, "the next
chunk starts at the first row whose running size within this partition
exceeds R". Those summaries (a few intervals per partition) are folded in
order on the driver (bounded by the partition count), and a second parallel
pass numbers the chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracat.session import checkpoint_root


def _chain(sizes: np.ndarray, budget: float):
    """Prefix arrays and next-chunk-start index of every row of one partition."""
    incl = np.cumsum(sizes, dtype="float64")
    excl = incl - sizes
    nxt = np.searchsorted(incl, excl + budget, side="right")
    nxt = np.maximum(nxt, np.arange(len(sizes)) + 1)
    return incl, excl, nxt


def _entry(incl: np.ndarray, r_in: float) -> int:
    return int(np.searchsorted(incl, r_in, side="right"))


def _summary_fn(size_col: str, budget: float):
    from pyspark import TaskContext

    def fn(batches):
        pid = TaskContext.get().partitionId()
        sizes = np.concatenate([b[size_col].to_numpy(dtype="float64") for b in batches] or [np.zeros(0)])
        n = len(sizes)
        total = float(sizes.sum())
        rows = []
        if n:
            incl, excl, nxt = _chain(sizes, budget)
            last_entry = min(_entry(incl, budget), n - 1)
            cands = np.arange(0, last_entry + 1)
            pos = cands.copy()
            count = np.ones(len(cands), dtype="int64")
            r_out = np.full(len(cands), np.nan)
            active = np.ones(len(cands), dtype=bool)
            while active.any():
                step = nxt[pos[active]]
                idx = np.flatnonzero(active)
                ended = step >= n
                r_out[idx[ended]] = excl[pos[idx[ended]]] + budget - total
                active[idx[ended]] = False
                pos[idx[~ended]] = step[~ended]
                count[idx[~ended]] += 1
            lo = np.concatenate([[-np.inf], incl[:-1]])[cands]
            hi = incl[cands]
            start = 0
            for k in range(1, len(cands) + 1):
                if k == len(cands) or count[k] != count[start] or r_out[k] != r_out[start]:
                    rows.append((pid, float(lo[start]), float(hi[k - 1]), int(count[start]), float(r_out[start]), total))
                    start = k
        rows.append((pid, float(sizes.sum()) if n else -np.inf, np.inf, 0, np.nan, total))
        yield pd.DataFrame(rows, columns=["pid", "lo", "hi", "chunks", "r_out", "total"])
    return fn


def _assign_fn(size_col: str, budget: float, plan: dict):
    from pyspark import TaskContext

    def fn(batches):
        pid = TaskContext.get().partitionId()
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        sizes = pdf[size_col].to_numpy(dtype="float64")
        r_in, before = plan[pid]
        chunk = np.full(len(sizes), before - 1, dtype="int64")
        if len(sizes):
            incl, excl, nxt = _chain(sizes, budget)
            e = _entry(incl, r_in)
            starts = np.zeros(len(sizes), dtype="int64")
            while e < len(sizes):
                starts[e] = 1
                e = int(nxt[e])
            chunk = before - 1 + np.cumsum(starts)
        yield pdf.assign(chunk=chunk)
    return fn


def greedy_chunks(df: DataFrame, order: list[Column], size: Column, budget: int,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``bytes`` (the row size) and ``chunk`` (0-based) by greedy packing in ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumn("bytes", size.cast("long")).repartitionByRange(n, *order).sortWithinPartitions(*order)
            .checkpoint(eager=True))
    summary_schema = "pid int, lo double, hi double, chunks long, r_out double, total double"
    summaries = rows.select("bytes").mapInPandas(_summary_fn("bytes", float(budget)), summary_schema)
    # A few intervals per partition: the fold below is bounded by the partition count.
    table = sorted((r.pid, r.lo, r.hi, r.chunks, r.r_out, r.total) for r in summaries.collect())
    by_pid: dict[int, list] = {}
    for pid, lo, hi, chunks, r_out, total in table:
        by_pid.setdefault(pid, []).append((lo, hi, chunks, r_out, total))
    plan, r, before = {}, -np.inf, 0
    for pid in range(rows.rdd.getNumPartitions()):
        plan[pid] = (r, before)
        entries = by_pid.get(pid)
        if not entries:
            continue
        total = entries[0][4]
        for lo, hi, chunks, r_out, _ in entries:
            if chunks == 0:
                if r >= lo:
                    r = r - total
                    break
            elif lo <= r < hi or (lo == -np.inf and r == -np.inf):
                before += chunks
                r = r_out
                break
    schema = T.StructType(rows.schema.fields + [T.StructField("chunk", T.LongType())])
    return rows.mapInPandas(_assign_fn("bytes", float(budget), plan), schema)
