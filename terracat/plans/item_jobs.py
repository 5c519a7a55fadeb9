"""Jobs that search, summarise, publish or remove whole sets of stored items."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J
from terracat.operators import aggregations as A
from terracat.operators.paging import global_index, total_count
from terracat.plans.sqlbits import FEATURES_CTE, jstr, tile_x_sql, tile_y_sql
from terracat.session import prepare, run_folder
from terracat.sources.tables import live, read_table, table_path


def _live(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return live(read_table(spark, base, "features"))


def _members(doc: str = "properties") -> F.Column:
    """Top-level members of a readable JSON object as map<key, variant>, else null."""
    return F.when(F.schema_of_variant(J.parse(doc)).startswith("OBJECT"), F.from_json(doc, "map<string,variant>"))


def _is_number(v: F.Column) -> F.Column:
    kind = F.schema_of_variant(v)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


SEARCH_UNTIL = datetime(2025, 1, 15, tzinfo=timezone.utc)
SEARCH_BOX = (5.0, 40.0, 20.0, 50.0)


def item_search(spark: SparkSession, base: str) -> DataFrame:
    """Items of all catalogs up to an instant and touching a box, placed by their name
    property (code point order, items without a name last)."""
    hits = _live(spark, base).filter((F.col("datetime") <= F.lit(SEARCH_UNTIL)) & geo.bbox_intersects("bbox", *SEARCH_BOX)) \
        .select("catalog_id", "collection_id", "feature_uid", J.string_value(J.parse("properties"), "name").alias("name"), "datetime")
    placed = global_index(hits, [F.col("name").asc_nulls_last(), F.col("feature_uid").asc()])
    return placed.select((F.col("_idx") + 1).cast("long").alias("pos"), *hits.columns)


ITEM_SEARCH_SQL = f"""
WITH {FEATURES_CTE},
h AS (SELECT *, {jstr('pj', 'name')} AS name FROM fj WHERE is_live AND datetime <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
      AND bbox.xmin <= 20 AND bbox.xmax >= 5 AND bbox.ymin <= 50 AND bbox.ymax >= 40)
SELECT row_number() OVER (ORDER BY name NULLS LAST, feature_uid) AS pos, catalog_id, collection_id, feature_uid, name,
  datetime FROM h
"""

ZONE_CELL, ZONE_SINCE = "u220", datetime(2024, 7, 1, tzinfo=timezone.utc)


def zone_aggregation(spark: SparkSession, base: str, cell: str = ZONE_CELL, since: datetime = ZONE_SINCE) -> DataFrame:
    """Feature count of one geohash cell since a date, and the mean of every numeric property."""
    at = A.centroid_for_grid(F.col("geom_type"), F.col("lon"), F.col("lat"), F.col("rings"))
    zone = _live(spark, base).filter(F.col("datetime") >= F.lit(since)).select("properties", at.alias("at")) \
        .filter(F.col("at").isNotNull()).filter(geo.geohash(F.col("at.x"), F.col("at.y"), len(cell)) == cell)
    numbers = zone.select(F.explode(_members()).alias("property", "_v")) \
        .filter(_is_number(F.col("_v"))).select("property", F.try_variant_get("_v", "$", "double").alias("_n"))
    return numbers.groupBy("property").agg(F.count(F.lit(1)).alias("n"), F.round(F.avg("_n"), 6).alias("mean_value")) \
        .withColumn("feature_count", total_count(zone))


def property_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """Field definitions of each collection, from the values its properties hold: the first
    of boolean, integer, bigint, double, string and jsonb that fits all of a key."""
    f = _live(spark, base)
    v = F.col("_v")
    kind = F.schema_of_variant(v)
    whole = F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    rank = (F.when(kind == "BOOLEAN", "boolean").when(whole.between(-2**31, 2**31 - 1), "integer").when(whole.isNotNull(), "bigint")
            .when(_is_number(v), "double").when(kind == "STRING", "string").otherwise("jsonb"))
    values = f.select("catalog_id", "collection_id", F.explode(_members()).alias("field", "_v")).select(
        "catalog_id", "collection_id", "field", F.when(~F.is_variant_null(v), rank).alias("_k"),
        F.when(kind == "STRING", F.char_length(F.try_variant_get(v, "$", "string"))).alias("_len"))
    k = F.col("_k")
    fields = values.groupBy("catalog_id", "collection_id", "field").agg(
        F.count(k).alias("value_count"), F.max("_len").alias("_len"),
        *[F.count_if(k == name).alias(f"_{name}") for name in ("boolean", "integer", "bigint", "double", "string")])
    n = F.col("value_count")
    data_type = (F.when(n == 0, "string").when(F.col("_boolean") == n, "boolean").when(F.col("_integer") == n, "integer")
                 .when(F.col("_integer") + F.col("_bigint") == n, "bigint")
                 .when(F.col("_integer") + F.col("_bigint") + F.col("_double") == n, "double")
                 .when(F.col("_string") == n, "string").otherwise("jsonb"))
    totals = f.groupBy("catalog_id", "collection_id").agg(F.count(F.lit(1)).alias("_all"))
    return fields.withColumn("data_type", data_type).join(totals, ["catalog_id", "collection_id"]).select(
        "catalog_id", "collection_id", "field", "data_type", "value_count", (n == F.col("_all")).alias("required"),
        F.when(F.col("data_type") == "string", F.col("_len")).cast("int").alias("max_length"))


def published_items(spark: SparkSession, base: str) -> DataFrame:
    """All live items as a flat public table: public id, trimmed name, lower-case land use,
    month and validity, without geometry and internal fields."""
    v = J.parse("properties")

    def cleaned(key: str) -> F.Column:
        return F.nullif(F.trim(J.string_value(v, key)), F.lit(""))

    return _live(spark, base).select(
        F.coalesce("external_id", "feature_uid").alias("id"), "catalog_id", "collection_id", cleaned("name").alias("name"),
        F.lower(cleaned("landuse")).alias("landuse"), F.date_format(F.coalesce("datetime", "start_datetime"), "yyyy-MM").alias("month"),
        F.col("valid_from").alias("start_datetime"), F.col("valid_to").alias("end_datetime"),
        F.greatest(F.coalesce("rank", F.lit(0)), F.lit(0)).cast("int").alias("priority"))


PUBLISHED_ITEMS_SQL = f"""
WITH {FEATURES_CTE}
SELECT coalesce(external_id, feature_uid) AS id, catalog_id, collection_id, nullif(trim({jstr('pj', 'name')}, ' '), '') AS name,
  lower(nullif(trim({jstr('pj', 'landuse')}, ' '), '')) AS landuse, strftime(coalesce(datetime, start_datetime), '%Y-%m') AS month,
  valid_from AS start_datetime, valid_to AS end_datetime, greatest(coalesce(rank, 0), 0) AS priority
FROM fj WHERE is_live
"""

CATALOG_TABLES = ["features", "feature_writes", "assets", "datastreams", "systems", "tracks", "subscriptions", "grants",
                  "work_events", "access_log"]


def catalog_hard_delete(spark: SparkSession, base: str, out: str | None = None, catalog: str = "air-watch") -> DataFrame:
    """Every table without the rows of one catalog, written anew, and how many rows went.

    Observations go with their datastream and listed files with the catalog's folder."""
    prepare(spark)
    target = out or run_folder(spark, "catalog_hard_delete")
    mine = F.coalesce(F.col("catalog_id") == catalog, F.lit(False))
    kept = {t: read_table(spark, base, t).filter(~mine) for t in CATALOG_TABLES}
    streams = read_table(spark, base, "datastreams").filter(mine).select("datastream_id")
    kept["observations"] = read_table(spark, base, "observations").join(streams, "datastream_id", "left_anti")
    kept["storage_listing"] = read_table(spark, base, "storage_listing").filter(~F.col("path").startswith(f"{catalog}/"))
    counts = []
    for name, rows in kept.items():
        rows.write.parquet(table_path(target, name))
        left = read_table(spark, target, name).count()
        counts.append((name, read_table(spark, base, name).count() - left, left))
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")


TILE_ZOOMS = [4, 8, 10]
#: From this zoom on: the least rank a feature needs, and the most points it may have.
LEAST_RANK = {0: 60, 8: 20}
MOST_POINTS = {0: 8, 8: None}
FIGURES_SINCE = datetime(2025, 3, 10, tzinfo=timezone.utc)


def _bracket(steps: dict, zoom: int):
    return steps[max(z for z in steps if z <= zoom)]


def joined_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Map tiles whose features carry the number and time of their recent edits, thinned by
    rank and geometry size for each zoom. Features join their figures before they are cut
    into tiles, so only joined ones multiply."""
    writes = read_table(spark, base, "feature_writes").filter(
        (F.col("op") == "upsert") & F.col("external_id").isNotNull() & (F.col("received_at") >= F.lit(FIGURES_SINCE)))
    figures = writes.select("write_id", "external_id", "received_at").distinct().groupBy("external_id") \
        .agg(F.count(F.lit(1)).alias("edits"), F.max("received_at").alias("last_edit"))
    points = F.when(F.col("geom_type") == "Point", 1).otherwise(F.coalesce(F.array_size("rings"), F.lit(0)))
    b = F.col("bbox")
    f = _live(spark, base).filter(b.isNotNull()).select(
        "feature_uid", "external_id", "rank", points.alias("_points"),
        geo.normalized_box(b["xmin"], b["ymin"], b["xmax"], b["ymax"]).alias("_box")).join(figures, "external_id")
    shown = []
    for z in TILE_ZOOMS:
        most = _bracket(MOST_POINTS, z)
        fits = (F.col("rank") >= _bracket(LEAST_RANK, z)) & (F.lit(True) if most is None else F.col("_points") <= most)
        shown.append(F.when(fits, F.lit(z)))
    cut = f.withColumn("z", F.explode(F.array_compact(F.array(*shown)))).withColumn("_t", geo.box_tile_range(F.col("_box"), F.col("z")))
    return cut.withColumn("x", F.explode(F.sequence("_t.x0", "_t.x1"))).withColumn("y", F.explode(F.sequence("_t.y0", "_t.y1"))) \
        .select("z", "x", "y", "feature_uid", "edits", "last_edit")


def _tiles_sql(z: int) -> str:
    most = _bracket(MOST_POINTS, z)
    fits = "" if most is None else f" AND CASE WHEN geom_type = 'Point' THEN 1 ELSE coalesce(len(rings), 0) END <= {most}"
    x, y = tile_x_sql, tile_y_sql
    return f"""SELECT {z} AS z, x, unnest(generate_series({y('y1', z)}, {y('y0', z)})) AS y, feature_uid, edits, last_edit FROM (
      SELECT *, unnest(generate_series({x('x0', z)}, {x('x1', z)})) AS x FROM f WHERE rank >= {_bracket(LEAST_RANK, z)}{fits})"""


JOINED_TILES_SQL = f"""
WITH w AS (SELECT external_id, count(DISTINCT write_id) AS edits, max(received_at) AS last_edit FROM feature_writes
           WHERE op = 'upsert' AND received_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00' GROUP BY external_id),
f AS (SELECT *, least(bbox.xmin, bbox.xmax) AS x0, greatest(bbox.xmin, bbox.xmax) AS x1, least(bbox.ymin, bbox.ymax) AS y0,
        greatest(bbox.ymin, bbox.ymax) AS y1
      FROM features JOIN w USING (external_id) WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND bbox IS NOT NULL)
{" UNION ALL ".join(_tiles_sql(z) for z in TILE_ZOOMS)}
"""
