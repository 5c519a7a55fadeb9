"""Aggregation jobs over the features table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J
from terracat.operators import aggregations as A
from terracat.plans.sqlbits import FEATURES_CTE, geohash_sql, jint, jnum, jstr, jtext, tile_x_sql, tile_y_sql
from terracat.session import prepare, run_folder
from terracat.sources.tables import live, read_table


def _features(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "features")


def term_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 values of properties.landuse over live features of all catalogs."""
    f = live(_features(spark, base))
    return A.term_buckets(f, J.parse("properties"), "landuse", size=10)


TERM_BUCKETS_SQL = f"""
WITH {FEATURES_CTE},
k AS (SELECT {jtext('pj', 'landuse')} AS key FROM fj
      WHERE is_live AND json_type(pj, '$.landuse') IS NOT NULL)
SELECT key, count(*) AS doc_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, key ASC NULLS LAST) AS INT) AS rank
FROM k GROUP BY key ORDER BY doc_count DESC, key ASC NULLS LAST LIMIT 10
"""


def numeric_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stats of numeric-looking properties.height strings per collection."""
    f = live(_features(spark, base))
    v = J.parse("properties")
    h = J.string_value(v, "height")
    return A.numeric_stats(f, F.when(h.rlike(J.NUMERIC_PATTERN), h), ["catalog_id", "collection_id"])


NUMERIC_STATS_SQL = f"""
WITH {FEATURES_CTE},
v AS (SELECT catalog_id, collection_id,
        CASE WHEN regexp_full_match({jstr('pj', 'height')}, '-?[0-9]+(\\.[0-9]+)?')
             THEN CAST({jstr('pj', 'height')} AS DECIMAL(38,10)) END AS h
      FROM fj WHERE is_live)
SELECT catalog_id, collection_id, count(h) AS value_count,
       CAST(min(h) AS DOUBLE) AS min_value, CAST(max(h) AS DOUBLE) AS max_value,
       CAST(sum(h) AS DOUBLE) AS sum_value,
       CASE WHEN count(h) > 0 THEN CAST(sum(h) AS DOUBLE) / count(h) END AS avg_value
FROM v GROUP BY catalog_id, collection_id
"""


def geohash_grid(spark: SparkSession, base: str) -> DataFrame:
    """Ten densest precision-5 geohash cells of live feature points."""
    f = live(_features(spark, base))
    return A.geohash_grid(f, F.col("lon"), F.col("lat"), precision=5, size=10)


GEOHASH_GRID_SQL = f"""
SELECT {geohash_sql('lon', 'lat', 5)} AS geohash, count(*) AS doc_count
FROM features
WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY 1 ORDER BY doc_count DESC, geohash ASC LIMIT 10
"""


def geotile_grid(spark: SparkSession, base: str) -> DataFrame:
    """Feature counts per zoom-6 web tile."""
    f = live(_features(spark, base))
    return A.geotile_grid(f, F.col("lon"), F.col("lat"), zoom=6)


GEOTILE_GRID_SQL = f"""
SELECT 6 AS z, {tile_x_sql('lon', 6)} AS x, {tile_y_sql('lat', 6, log_form=True)} AS y, count(*) AS doc_count
FROM features
WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY 1, 2, 3
"""


def date_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Live features per calendar month of datetime (else start_datetime)."""
    f = live(_features(spark, base))
    return A.date_histogram(f, F.coalesce("datetime", "start_datetime"), interval="month")


DATE_HISTOGRAM_SQL = """
SELECT date_trunc('month', coalesce(datetime, start_datetime) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket,
       count(*) AS doc_count
FROM features
WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND coalesce(datetime, start_datetime) IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def collection_extents(spark: SparkSession, base: str) -> DataFrame:
    """Spatial and temporal extent plus item count of every collection."""
    f = live(_features(spark, base))
    return A.spatial_temporal_extent(f, ["catalog_id", "collection_id"])


COLLECTION_EXTENTS_SQL = """
SELECT catalog_id, collection_id,
  CASE WHEN count(bbox) = 0 THEN -180.0 ELSE min(bbox.xmin) END AS xmin,
  CASE WHEN count(bbox) = 0 THEN -90.0 ELSE min(bbox.ymin) END AS ymin,
  CASE WHEN count(bbox) = 0 THEN 180.0 ELSE max(bbox.xmax) END AS xmax,
  CASE WHEN count(bbox) = 0 THEN 90.0 ELSE max(bbox.ymax) END AS ymax,
  min(coalesce(datetime, start_datetime)) AS t_min, max(coalesce(datetime, end_datetime)) AS t_max,
  count(*) AS item_count
FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL
GROUP BY catalog_id, collection_id
"""


def approx_distinct_items(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct external ids per collection (1 % rsd)."""
    f = _features(spark, base)
    return A.approx_distinct(f, F.col("external_id"), ["catalog_id", "collection_id"], rsd=0.01) \
        .withColumnRenamed("approx", "approx_items")


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of properties.population with interval 1000."""
    f = live(_features(spark, base))
    return A.value_histogram(f, J.number_value(J.parse("properties"), "population"), 1000)


VALUE_HISTOGRAM_SQL = f"""
WITH {FEATURES_CTE}
SELECT CAST(floor({jnum('pj', 'population')} / 1000) * 1000 AS BIGINT) AS bucket, count(*) AS doc_count
FROM fj WHERE is_live AND {jnum('pj', 'population')} IS NOT NULL GROUP BY 1
"""


def grouped_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Group live features by catalog and geometry type with spec aggregates."""
    v = J.parse("properties")
    f = live(_features(spark, base)).select(
        "catalog_id", "geom_type", "rank", "bbox",
        J.number_value(v, "population", "bigint").alias("pop"),
        J.string_value(v, "landuse").alias("landuse"))
    out = A.grouped(f, ["catalog_id", "geom_type"], [
        ("n", "count", None),
        ("pop_sum", "sum", F.col("pop")),
        ("any_ranked", "bool_or", F.col("rank").isNotNull()),
        ("all_ranked", "bool_and", F.col("rank").isNotNull()),
        ("landuse_values", "distinct_sorted", F.col("landuse")),
        ("_xmin", "min", F.col("bbox.xmin")), ("_ymin", "min", F.col("bbox.ymin")),
        ("_xmax", "max", F.col("bbox.xmax")), ("_ymax", "max", F.col("bbox.ymax")),
    ])
    extent = F.when(F.col("_xmin").isNotNull(), F.array("_xmin", "_ymin", "_xmax", "_ymax"))
    return out.select("catalog_id", "geom_type", "n", F.col("pop_sum").cast("long").alias("pop_sum"),
                      "any_ranked", "all_ranked", "landuse_values", extent.alias("extent"))


GROUPED_AGGREGATES_SQL = f"""
WITH {FEATURES_CTE}
SELECT catalog_id, geom_type, count(*) AS n, CAST(sum({jint('pj', 'population')}) AS BIGINT) AS pop_sum,
  bool_or(rank IS NOT NULL) AS any_ranked, bool_and(rank IS NOT NULL) AS all_ranked,
  coalesce(list_sort(list_distinct(list({jstr('pj', 'landuse')}))), []) AS landuse_values,
  CASE WHEN count(bbox) > 0 THEN [min(bbox.xmin), min(bbox.ymin), max(bbox.xmax), max(bbox.ymax)] END AS extent
FROM fj WHERE is_live GROUP BY catalog_id, geom_type
"""


def grid_cell_aggregation(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean population per precision-4 geohash cell of the vertex-mean centroid."""
    f = live(_features(spark, base))
    c = A.centroid_for_grid(F.col("geom_type"), F.col("lon"), F.col("lat"), F.col("rings"))
    pop = J.number_value(J.parse("properties"), "population")
    pts = f.select(c["x"].alias("_cx"), c["y"].alias("_cy"), pop.alias("_pop")).filter(F.col("_cx").isNotNull())
    cell = geo.geohash(F.col("_cx"), F.col("_cy"), 4)
    return A.grid_cells(pts, cell, {"mean_population": F.col("_pop")})


GRID_CELL_AGGREGATION_SQL = f"""
WITH {FEATURES_CTE},
c AS (
  SELECT *,
    CASE WHEN geom_type IN ('Polygon', 'LineString') AND rings IS NOT NULL AND len(rings) > 0
           THEN list_sum([p.x for p in rings]) / len(rings)
         WHEN geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS cx,
    CASE WHEN geom_type IN ('Polygon', 'LineString') AND rings IS NOT NULL AND len(rings) > 0
           THEN list_sum([p.y for p in rings]) / len(rings)
         WHEN geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS cy
  FROM fj WHERE is_live)
SELECT {geohash_sql('cx', 'cy', 4)} AS cell, count(*) AS count,
       round(avg({jnum('pj', 'population')}), 6) AS mean_population
FROM c WHERE cx IS NOT NULL GROUP BY 1
"""


def dimension_members(spark: SparkSession, base: str) -> DataFrame:
    """properties.landuse values as an ordered dimension with item counts."""
    f = live(_features(spark, base))
    return A.dimension_members(f, J.string_value(J.parse("properties"), "landuse"))


DIMENSION_MEMBERS_SQL = f"""
WITH {FEATURES_CTE},
m AS (SELECT {jstr('pj', 'landuse')} AS member FROM fj WHERE is_live)
SELECT member, count(*) AS item_count,
       CAST(row_number() OVER (ORDER BY CAST(member AS BLOB)) AS INT) AS ord
FROM m WHERE member IS NOT NULL GROUP BY member
"""


def collection_aggregations(spark: SparkSession, base: str) -> DataFrame:
    """Four named aggregations over the parcels and buildings collections, long form."""
    feats = _features(spark, base)
    parts = [live(feats).filter((F.col("catalog_id") == "city-parcels") & (F.col("collection_id") == c))
             for c in ("parcels", "buildings")]
    src = parts[0].unionByName(parts[1])

    def count_rows(df):
        return A.long_metrics(df, {"count": F.count(F.lit(1))})

    def landuse_terms(df):
        t = A.term_buckets(df, J.parse("properties"), "landuse", size=10)
        return t.select(F.col("key").alias("bucket"), F.lit("count").alias("metric"),
                        F.col("doc_count").cast("double").alias("value"))

    def height_stats(df):
        h = J.numeric_text(J.parse("properties"), "height")
        return A.long_metrics(df, {"min": F.min(h), "max": F.max(h), "avg": F.avg(h),
                                   "sum": F.sum(h), "count": F.count(h)})

    def extent(df):
        b = F.col("bbox")
        return A.long_metrics(df, {"xmin": F.min(b["xmin"]), "ymin": F.min(b["ymin"]),
                                   "xmax": F.max(b["xmax"]), "ymax": F.max(b["ymax"])})

    return A.multi_aggregations(src, [("count", count_rows), ("landuse_terms", landuse_terms),
                                      ("height_stats", height_stats), ("extent", extent)],
                                run_folder(spark, "collection_aggregations"))


COLLECTION_AGGREGATIONS_SQL = f"""
WITH {FEATURES_CTE},
src AS (SELECT * FROM fj WHERE is_live AND catalog_id = 'city-parcels' AND collection_id = 'parcels'
        UNION ALL
        SELECT * FROM fj WHERE is_live AND catalog_id = 'city-parcels' AND collection_id = 'buildings'),
h AS (SELECT CASE WHEN regexp_full_match({jstr('pj', 'height')}, '-?[0-9]+(\\.[0-9]+)?')
                  THEN CAST({jstr('pj', 'height')} AS DOUBLE) END AS h FROM src),
terms AS (SELECT {jtext('pj', 'landuse')} AS key, count(*) AS n FROM src
          WHERE json_type(pj, '$.landuse') IS NOT NULL GROUP BY 1
          ORDER BY n DESC, key ASC NULLS LAST LIMIT 10)
SELECT 'count' AS agg, NULL AS bucket, 'count' AS metric, CAST(count(*) AS DOUBLE) AS value FROM src
UNION ALL SELECT 'landuse_terms', key, 'count', CAST(n AS DOUBLE) FROM terms
UNION ALL SELECT 'height_stats', NULL, 'min', min(h) FROM h
UNION ALL SELECT 'height_stats', NULL, 'max', max(h) FROM h
UNION ALL SELECT 'height_stats', NULL, 'avg', avg(h) FROM h
UNION ALL SELECT 'height_stats', NULL, 'sum', sum(h) FROM h
UNION ALL SELECT 'height_stats', NULL, 'count', CAST(count(h) AS DOUBLE) FROM h
UNION ALL SELECT 'extent', NULL, 'xmin', min(bbox.xmin) FROM src
UNION ALL SELECT 'extent', NULL, 'ymin', min(bbox.ymin) FROM src
UNION ALL SELECT 'extent', NULL, 'xmax', max(bbox.xmax) FROM src
UNION ALL SELECT 'extent', NULL, 'ymax', max(bbox.ymax) FROM src
"""
