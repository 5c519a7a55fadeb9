"""Sorting and paging: offset pages, keyset pages, peek flags, totals and a
distributed global row index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.session import checkpoint_root, run_folder


def total_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery, computed apart from any page."""
    return df.select(F.count(F.lit(1))).scalar()


def offset_page(df: DataFrame, order: list[Column], offset: int, limit: int,
                with_total: bool = True) -> DataFrame:
    """One page by offset/limit with ``has_next`` and (optionally) ``number_matched``.

    The page is a distributed top-(offset+limit+1); the extra row only decides
    ``has_next`` and is dropped. The total is a separate aggregate.
    """
    peek = df.orderBy(*order).offset(offset).limit(limit + 1)
    w = Window.orderBy(*order)
    ranked = peek.withColumn("_pos", F.row_number().over(w)).withColumn(
        "has_next", F.max("_pos").over(Window.partitionBy(F.lit(1))) > limit)
    out = ranked.filter(F.col("_pos") <= limit).drop("_pos")
    if with_total:
        out = out.withColumn("number_matched", total_count(df))
    return out


def keyset_page(df: DataFrame, keys: list[str], after: tuple | None, size: int,
                descending: bool = False) -> DataFrame:
    """The ``size`` rows strictly after ``after`` in lexicographic key order."""
    if after is not None:
        cond = None
        for i in range(len(keys) - 1, -1, -1):
            k, v = F.col(keys[i]), F.lit(after[i])
            step = (k < v) if descending else (k > v)
            cond = step if cond is None else step | ((k == v) & cond)
        df = df.filter(cond)
    order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    return df.orderBy(*order).limit(size)


def global_index(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """Add ``_idx``: the 0-based position of each row in the total ``order``.

    Rows are range-partitioned and sorted within partitions; each partition's
    row count becomes an offset (one small row per partition, broadcast), so no
    step moves all rows into one task. ``order`` must be a total order.
    """
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    checkpoint_root(df.sparkSession)
    # Materialised once so the count branch and the row branch see the same numbering.
    parted = (df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
              .checkpoint(eager=True))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = parted.join(F.broadcast(offsets), "_pid")
    return joined.withColumn("_idx", F.col("_off") + F.col("_local")).drop("_pid", "_local", "_off")


def _positions_in_partition(group_cols: list[str]):
    """mapInPandas body: 0-based position of each row within its group inside one
    sorted partition, carried across Arrow batches; also tags the partition id."""
    import pandas as pd
    from pyspark import TaskContext

    def key_at(pdf, i):
        return tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[i].tolist())

    def fn(batches):
        pid = TaskContext.get().partitionId()
        last_key, last_count = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_pid=pd.Series(dtype="int32"), _lpos=pd.Series(dtype="int64"))
                continue
            g = pdf.groupby(group_cols, sort=False, dropna=False)
            codes = g.ngroup().to_numpy()
            pos = g.cumcount().to_numpy().astype("int64")
            first, tail = key_at(pdf, 0), key_at(pdf, len(pdf) - 1)
            if last_key is not None and first == last_key:
                pos[codes == codes[0]] += last_count
            tail_count = int((codes == codes[-1]).sum())
            single = bool((codes == codes[0]).all())
            last_count = tail_count + (last_count if (single and last_key == tail) else 0)
            last_key = tail
            yield pdf.assign(_pid=pid, _lpos=pos)
    return fn


def group_positions(df: DataFrame, group: list[str], order: list[Column],
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: 0-based position of each row within its group by ``order``.

    Works like ``row_number() over (partition by group order by ...) - 1`` but
    a hot group is spread over many tasks: rows are range-partitioned on
    (group, order) and numbered inside each partition; a group running over a
    partition boundary gets the counts of its earlier partitions added from a
    table with at most two rows per partition (broadcast, bounded).
    ``order`` should make the order total for repeatable positions.
    """
    from pyspark.sql import types as T
    n = int(num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    parted = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    schema = T.StructType(parted.schema.fields + [T.StructField("_pid", T.IntegerType()),
                                                   T.StructField("_lpos", T.LongType())])
    # Written once to the shared checkpoint folder: the partition numbering must be
    # read identically by the count branch and the row branch below, and a
    # recomputed range shuffle could draw different boundaries.
    checkpoint_root(df.sparkSession)
    local = parted.mapInPandas(_positions_in_partition(group), schema).checkpoint(eager=True)
    counts = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    spanning = counts.withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy(*group))) \
        .filter(F.col("_parts") > 1)
    offsets = spanning.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy("_pid")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .select(F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_og{i}") for i, g in enumerate(group)], "_off")
    # At most two spanning groups per partition: the table is bounded by the partition count.
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(f"_og{i}")) for i, g in enumerate(group)]
    joined = local.join(F.broadcast(offsets), cond, "left")
    return joined.select(*df.columns, (F.col("_lpos") + F.coalesce(F.col("_off"), F.lit(0))).alias("_pos"))


def nearest_rank(df: DataFrame, group: list[str], value: str, p: float) -> DataFrame:
    """Per group: n, the value at 0-based index round_half_even(p * (n - 1)) of the
    ascending values, and the maximum. Exact, without gathering a group in one task."""
    vals = df.filter(F.col(value).isNotNull()).select(*group, value)
    pos = group_positions(vals, group, [F.col(value).asc()])
    # Numbering rows in pandas turns NaN into null, and no value was null before.
    kind = dict(vals.dtypes)[value]
    known = F.coalesce(F.col(value), F.lit(float("nan")).cast(kind)) if kind in ("float", "double") else F.col(value)
    stats = pos.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.max(known).alias("max_value"))
    stats = stats.withColumn("_k", F.bround(F.lit(p) * (F.col("n") - 1), 0).cast("long"))
    # Written first, so that Spark knows its size and doesn't shuffle all values to join them with a small table.
    target = run_folder(df.sparkSession, "nearest_rank")
    stats.write.parquet(target)
    picked = pos.join(df.sparkSession.read.parquet(target), group).filter(F.col("_pos") == F.col("_k"))
    return picked.select(*group, "n", F.col(value).alias("p_value"), "max_value")


def _running_max_in_partition(value_col: str):
    """mapInPandas body: greatest ``value_col`` strictly before each row inside one
    sorted partition (carried across Arrow batches), plus the partition id."""
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    def fn(batches):
        pid = TaskContext.get().partitionId()
        carry = None
        for pdf in batches:
            v = pd.to_numeric(pdf[value_col], errors="coerce").to_numpy(dtype="float64")
            filled = np.where(np.isnan(v), -np.inf, v)
            run = np.maximum.accumulate(filled) if len(filled) else filled
            before = np.concatenate([[-np.inf], run[:-1]]) if len(run) else run
            if carry is not None:
                before = np.maximum(before, carry)
            if len(run):
                carry = run[-1] if carry is None else max(carry, run[-1])
            out = pd.Series(before).replace(-np.inf, np.nan)
            yield pdf.assign(_pid=pid, _before=out.to_numpy())
    return fn


def prefix_max_before(df: DataFrame, order: list[Column], value: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``_max_before``: the greatest ``value`` (a number) over all rows strictly
    earlier in the total ``order`` (null for the first row).

    Rows are range-partitioned and scanned in order inside each partition; the
    maxima of earlier partitions (one row per partition, broadcast) are folded in.
    """
    from pyspark.sql import types as T
    n = int(num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    parted = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = T.StructType(parted.schema.fields + [T.StructField("_pid", T.IntegerType()),
                                                   T.StructField("_before", T.DoubleType())])
    local = parted.mapInPandas(_running_max_in_partition(value), schema).checkpoint(eager=True)
    pmax = local.groupBy("_pid").agg(F.max(value).cast("double").alias("_pm"))
    prior = pmax.withColumn("_prior", F.max("_pm").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).select(
        F.col("_pid").alias("_ppid"), "_prior")
    # One row per partition: bounded by the partition count.
    j = local.join(F.broadcast(prior), F.col("_pid") == F.col("_ppid"), "left")
    return j.select(*df.columns, F.greatest(F.col("_before"), F.col("_prior")).alias("_max_before"))


def _neighbours_fn(group_cols: list[str], cols: list[str], carry_cols: list[str]):
    """mapInPandas body over one sorted partition: previous/next value of ``cols`` and
    the last non-null earlier value of ``carry_cols`` inside the group, plus edge markers."""
    import pandas as pd
    from pyspark import TaskContext

    def fn(batches):
        pid = TaskContext.get().partitionId()
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        if pdf.empty:
            return
        g = pdf.groupby(group_cols, sort=False, dropna=False)
        out = {"_pid": pid}
        for c in cols:
            out[f"_prev_{c}"] = g[c].shift(1)
            out[f"_next_{c}"] = g[c].shift(-1)
        for c in carry_cols:
            out[f"_last_{c}"] = g[c].transform(lambda s: s.shift(1).ffill())
        pos = pd.Series(range(len(pdf)))
        out["_edge"] = (pos == 0).map({True: "first", False: None})
        out["_edge"] = out["_edge"].where(pos != len(pdf) - 1, "last" if len(pdf) > 1 else "only")
        yield pdf.assign(**out)
    return fn


def neighbours_in_group(df: DataFrame, group: list[str], order: list[Column], cols: list[str] | None = None,
                        carry: list[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``_prev_<c>``/``_next_<c>`` (neighbouring rows' values of ``cols``) and
    ``_last_<c>`` (the last non-null earlier value of ``carry``), all within the group
    in ``order`` — like lag/lead/last(ignorenulls) over a window, but a group
    holding a large share of the rows is spread over many range partitions.

    Rows at partition edges take their missing neighbour from a table of the first
    and last row of every partition (bounded by the partition count, broadcast).
    ``order`` must be a total order within each group.
    """
    from pyspark.sql import types as T
    cols, carry = cols or [], carry or []
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    parted = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    fields = {f.name: f for f in df.schema.fields}
    extra = [T.StructField("_pid", T.IntegerType())]
    extra += [T.StructField(f"_{k}_{c}", fields[c].dataType) for c in cols for k in ("prev", "next")]
    extra += [T.StructField(f"_last_{c}", fields[c].dataType) for c in carry]
    extra += [T.StructField("_edge", T.StringType())]
    schema = T.StructType(parted.schema.fields + extra)
    # Written once: the edge table and the rows must see the same partitioning.
    local = parted.mapInPandas(_neighbours_fn(group, cols, carry), schema).checkpoint(eager=True)

    edge_rows = local.filter(F.col("_edge").isNotNull())
    gstruct = F.struct(*[F.col(g) for g in group])
    firsts = edge_rows.filter(F.col("_edge").isin("first", "only")).select(
        "_pid", gstruct.alias("_fg"), F.struct(*[F.col(c) for c in cols]).alias("_fv"))
    lasts = edge_rows.filter(F.col("_edge").isin("last", "only")).select(
        "_pid", gstruct.alias("_lg"), F.struct(*[F.col(c) for c in cols]).alias("_lv"),
        F.struct(*[F.coalesce(F.col(c), F.col(f"_last_{c}")).alias(c) for c in carry]).alias("_lc"))
    edges = firsts.join(lasts, "_pid")
    w = Window.orderBy("_pid")
    edges = edges.select(
        "_pid", "_fg", "_lg",
        F.lag("_lg").over(w).alias("_pg"), F.lag("_lv").over(w).alias("_pv"),
        F.lead("_fg").over(w).alias("_ng"), F.lead("_fv").over(w).alias("_nv"))
    if carry:
        # Carry of a group into a partition: the newest non-null value it had in any
        # earlier partition where it was the last group.
        lc = lasts.select("_pid", "_lg", "_lc")
        per_group = Window.partitionBy("_lg").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        carried = lc.select("_pid", "_lg", *[F.last(F.col(f"_lc.{c}"), ignorenulls=True).over(per_group).alias(f"_cv_{c}")
                                             for c in carry])
        # Each partition's first group takes the carry of the nearest earlier
        # partition that ended in the same group.
        prev_any = lc.select("_pid", "_lg", *[F.col(f"_lc.{c}").alias(f"_own_{c}") for c in carry]).join(
            carried, ["_pid", "_lg"])
        agg = prev_any.select("_pid", "_lg", *[F.coalesce(F.col(f"_own_{c}"), F.col(f"_cv_{c}")).alias(f"_upto_{c}")
                                               for c in carry])
        nearest = edges.select("_pid", "_fg").join(
            agg.withColumnRenamed("_pid", "_apid"), F.col("_fg") == F.col("_lg"), "left") \
            .filter(F.col("_apid").isNull() | (F.col("_apid") < F.col("_pid")))
        pick = Window.partitionBy("_pid").orderBy(F.col("_apid").desc_nulls_last())
        nearest = nearest.withColumn("_r", F.row_number().over(pick)).filter("_r = 1") \
            .select("_pid", *[F.col(f"_upto_{c}").alias(f"_in_{c}") for c in carry])
        edges = edges.join(nearest, "_pid", "left")
    # Bounded by the partition count.
    e = F.broadcast(edges.withColumnRenamed("_pid", "_epid"))
    j = local.join(e, local["_pid"] == F.col("_epid"), "left")
    gcur = gstruct
    is_first = F.col("_edge").isin("first", "only")
    is_last = F.col("_edge").isin("last", "only")
    out = [F.col(c) for c in df.columns]
    for c in cols:
        out.append(F.when(is_first & (F.col("_pg") == gcur), F.col(f"_pv.{c}")).otherwise(F.col(f"_prev_{c}")).alias(f"_prev_{c}"))
        out.append(F.when(is_last & (F.col("_ng") == gcur), F.col(f"_nv.{c}")).otherwise(F.col(f"_next_{c}")).alias(f"_next_{c}"))
    for c in carry:
        in_first_group = F.col("_fg") == gcur
        out.append(F.coalesce(F.col(f"_last_{c}"), F.when(in_first_group, F.col(f"_in_{c}"))).alias(f"_last_{c}"))
    return j.select(*out)
