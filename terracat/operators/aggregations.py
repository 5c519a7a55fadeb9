"""Aggregations over feature tables: term buckets, numeric stats, grids,
histograms, extents, grouped specs and multi-aggregation requests.

All of them are hash aggregations with map-side partial aggregation, so a hot
collection or a hot term is combined per task before the shuffle; top-N results
use ``orderBy().limit()``, which Spark runs as a per-partition top-k followed by
a single small merge.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J

# World box used when a collection has no stored bbox.
WORLD_BOX = (-180.0, -90.0, 180.0, 90.0)


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank column.

    The limit runs as a distributed top-k; only the ``n`` survivors are ranked.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def term_buckets(df: DataFrame, v: Column, key: str, size: int = 10) -> DataFrame:
    """Count rows per value of a JSON member; only rows having the key count.

    A JSON null value is its own bucket (key null). Order: count desc, key asc
    with null last. Returns key, doc_count, rank.
    """
    keyed = df.select(J.has_key(v, key).alias("_has"), J.text_value(v, key).alias("key"))
    counts = keyed.filter("_has").groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))
    order = [F.col("doc_count").desc(), F.col("key").asc_nulls_last()]
    return ranked_top(counts, order, size).select("key", "doc_count", F.col("rank").cast("int"))


def numeric_stats(df: DataFrame, value: Column, by: list[str]) -> DataFrame:
    """min/max/sum/avg/count of a plain decimal text (``-?digits[.digits]``) per group.

    Whole part and fraction are summed apart as exact decimals, so digits cancel exactly
    whatever the order of rows. Texts or sums beyond 38 digits count as doubles instead.
    Every group with a row appears, with nulls when no value qualifies.
    """
    number = value.try_cast("double")
    sign = F.when(value.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.split_part(value, F.lit("."), F.lit(1)).try_cast("decimal(38,0)")
    part = F.concat(sign, F.lit("0."), F.split_part(value, F.lit("."), F.lit(2)), F.lit("0")).try_cast("decimal(28,24)")
    exact = F.count(whole) == F.count(number)
    total = F.when(exact, F.try_sum(whole).cast("double") + F.try_sum(part).cast("double"))
    agg = df.groupBy(*by).agg(
        F.count(number).alias("value_count"), F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        F.coalesce(total, F.sum(number)).alias("sum_value"))
    return agg.withColumn("avg_value", F.when(F.col("value_count") > 0, F.col("sum_value") / F.col("value_count")))


def geohash_grid(df: DataFrame, lon: Column, lat: Column, precision: int = 5, size: int = 10) -> DataFrame:
    cells = df.filter(lon.isNotNull() & lat.isNotNull()).select(geo.geohash(lon, lat, precision).alias("geohash"))
    counts = cells.groupBy("geohash").agg(F.count(F.lit(1)).alias("doc_count"))
    return counts.orderBy(F.col("doc_count").desc(), F.col("geohash").asc()).limit(size)


def geotile_grid(df: DataFrame, lon: Column, lat: Column, zoom: int) -> DataFrame:
    tiles = df.filter(lon.isNotNull() & lat.isNotNull()).select(
        F.lit(zoom).alias("z"), geo.tile_x(lon, zoom).alias("x"), geo.tile_y(lat, zoom, use_log_form=True).alias("y"))
    return tiles.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("doc_count"))


# Interval names accepted by the date histogram, mapped to date_trunc units.
INTERVAL_UNITS = {
    "1d": "day", "1 day": "day", "day": "day",
    "1h": "hour", "1 hour": "hour", "hour": "hour",
    "1w": "week", "1 week": "week", "week": "week",
    "1M": "month", "1 month": "month", "month": "month",
    "1q": "quarter", "quarter": "quarter",
    "1y": "year", "1 year": "year", "year": "year",
    "minute": "minute", "second": "second",
}


def date_histogram(df: DataFrame, t: Column, interval: str = "day") -> DataFrame:
    unit = INTERVAL_UNITS.get(interval)
    if unit is None:
        raise ValueError(f"unknown histogram interval: {interval!r}")
    buckets = df.filter(t.isNotNull()).select(F.date_trunc(unit, t).alias("bucket"))
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_count")).orderBy("bucket")


def spatial_temporal_extent(df: DataFrame, by: list[str]) -> DataFrame:
    """bbox and time extent per group in one pass; world box when no bbox exists."""
    b = F.col("bbox")
    agg = df.groupBy(*by).agg(
        F.min(b["xmin"]).alias("xmin"), F.min(b["ymin"]).alias("ymin"),
        F.max(b["xmax"]).alias("xmax"), F.max(b["ymax"]).alias("ymax"),
        F.min(F.coalesce("datetime", "start_datetime")).alias("t_min"),
        F.max(F.coalesce("datetime", "end_datetime")).alias("t_max"),
        F.count(F.lit(1)).alias("item_count"),
        F.count(b).alias("_boxes"),
    )
    no_box = F.col("_boxes") == 0
    wx0, wy0, wx1, wy1 = WORLD_BOX
    return agg.select(
        *by,
        F.when(no_box, F.lit(wx0)).otherwise(F.col("xmin")).alias("xmin"),
        F.when(no_box, F.lit(wy0)).otherwise(F.col("ymin")).alias("ymin"),
        F.when(no_box, F.lit(wx1)).otherwise(F.col("xmax")).alias("xmax"),
        F.when(no_box, F.lit(wy1)).otherwise(F.col("ymax")).alias("ymax"),
        "t_min", "t_max", "item_count",
    )


def approx_distinct(df: DataFrame, value: Column, by: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group (mergeable sketch)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).alias("approx"))


def value_histogram(df: DataFrame, value: Column, interval: float) -> DataFrame:
    bucket = (F.floor(value / F.lit(interval)) * F.lit(interval)).cast("long")
    return (df.filter(value.isNotNull()).select(bucket.alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_count")))


# Aggregate names a grouped spec may use, mapped to Column builders.
ALLOWED_AGGREGATES = {
    "count": lambda c: F.count(F.lit(1)) if c is None else F.count(c),
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "array_agg": lambda c: F.array_sort(F.collect_list(c)),
    "json_agg": lambda c: F.to_json(F.array_sort(F.collect_list(c))),
    "jsonb_agg": lambda c: F.to_json(F.array_sort(F.collect_list(c))),
    "string_agg": lambda c: F.concat_ws(",", F.array_sort(F.collect_list(c))),
    "bool_and": F.bool_and,
    "bool_or": F.bool_or,
    "distinct_sorted": lambda c: F.array_sort(F.collect_set(c)),
}


def grouped(df: DataFrame, by: list[str], selections: list[tuple[str, str, Column | None]]) -> DataFrame:
    """Group by spec columns with aggregates from the allowed set.

    ``selections`` holds (output name, aggregate name, input column).
    """
    aggs = []
    for name, fn, c in selections:
        if fn not in ALLOWED_AGGREGATES:
            raise ValueError(f"aggregate {fn!r} is not allowed")
        aggs.append(ALLOWED_AGGREGATES[fn](c).alias(name))
    return df.groupBy(*by).agg(*aggs)


def centroid_for_grid(geom_type: Column, lon: Column, lat: Column, rings: Column) -> Column:
    """Vertex-mean centroid for paths and rings, the point itself for points."""
    vm = geo.vertex_mean(rings)
    is_area = geom_type.isin("Polygon", "LineString") & rings.isNotNull() & (F.size(rings) > 0)
    return (F.when(is_area, vm)
            .when((geom_type == "Point") & lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("x"), lat.alias("y"))))


def grid_cells(df: DataFrame, cell: Column, means: dict[str, Column]) -> DataFrame:
    """Count per cell and per-property means rounded half away from zero to 6 places."""
    aggs = [F.count(F.lit(1)).alias("count")]
    aggs += [F.round(F.avg(c), 6).alias(name) for name, c in means.items()]
    return df.withColumn("cell", cell).filter(F.col("cell").isNotNull()).groupBy("cell").agg(*aggs)


def dimension_members(df: DataFrame, member: Column) -> DataFrame:
    """Distinct non-null members with item counts and a 1-based order (byte order)."""
    counts = (df.select(member.alias("member")).filter(F.col("member").isNotNull())
              .groupBy("member").agg(F.count(F.lit(1)).alias("item_count")))
    # Member sets are small (distinct property values); the ordered window runs
    # over the aggregated rows only.
    return counts.withColumn("ord", F.row_number().over(Window.orderBy(F.col("member").cast("binary"))).cast("int"))


def multi_aggregations(df: DataFrame, requests: list[tuple[str, Callable[[DataFrame], DataFrame]]], folder: str) -> DataFrame:
    """Run named aggregations over one input and return long rows (agg, bucket, metric, value).

    Each request is (name, fn) where fn(df) returns rows (bucket, metric, value). Requests
    run one by one and leave their rows under ``folder``, so one that fails, while it is
    planned or while it runs, gives a single row with metric 'error' and the others stay.
    """
    schema = "agg string, bucket string, metric string, value double"
    for i, (name, fn) in enumerate(requests):
        try:
            fn(df).select(F.lit(name).alias("agg"), F.col("bucket").cast("string"), F.col("metric").cast("string"),
                          F.col("value").cast("double")).write.parquet(f"{folder}/request={i}")
        except (PySparkException, Py4JJavaError):
            df.sparkSession.createDataFrame([(name, None, "error", None)], schema) \
                .write.mode("overwrite").parquet(f"{folder}/request={i}")
    return df.sparkSession.read.schema(schema).parquet(*[f"{folder}/request={i}" for i in range(len(requests))])


def long_metrics(df: DataFrame, metrics: dict[str, Column], bucket: Column | None = None) -> DataFrame:
    """Aggregate metrics into long rows (bucket, metric, value)."""
    row = df.agg(*[c.cast("double").alias(k) for k, c in metrics.items()])
    stack = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in metrics]))
    out = row.select(stack.alias("m")).select(
        (bucket if bucket is not None else F.lit(None).cast("string")).alias("bucket"),
        F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))
    return out
