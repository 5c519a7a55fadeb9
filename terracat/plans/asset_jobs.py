"""Jobs over stored assets: reconciling them with the file store, purging them, and the
bounds of city-model buildings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J
from terracat.operators.solids import solid_measures
from terracat.session import prepare, run_folder
from terracat.sources.tables import read_table

NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)
UPLOAD_GRACE = timedelta(minutes=60)


def listing_reconcile(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Uploads that never finished, assets whose file is gone, and files without an asset.
    Totals per catalog are written to ``totals``."""
    prepare(spark)
    assets = read_table(spark, base, "assets").filter(F.col("status") != "deleted")
    path = F.col("path")
    files = read_table(spark, base, "storage_listing").filter(path.contains("/") & ~path.endswith("/")).select(
        F.split_part(path, F.lit("/"), F.lit(1)).alias("catalog_id"),
        F.nullif(F.regexp_extract(path, r"(?s)^[^/]*/collections/([^/]+)/.", 1), F.lit("")).alias("collection_id"),
        F.split_part(path, F.lit("/"), F.lit(-1)).alias("filename"), "path")
    physical = assets.filter(F.col("kind") == "physical")
    nothing = F.lit(None).cast("string")

    def finding(kind: str, rows: DataFrame, asset_id: Column, where: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), "catalog_id", "collection_id", asset_id.alias("asset_id"), "filename",
                           where.alias("path"))

    stuck = physical.filter((F.col("status") == "pending") & (F.col("created_at") < F.lit(NOW - UPLOAD_GRACE)))
    ghosts = physical.filter((F.col("status") == "active") & (F.col("uri") != "") & (F.col("filename") != "")) \
        .join(files.select("catalog_id", "filename"), ["catalog_id", "filename"], "left_anti")
    a, f = assets.alias("a"), files.alias("f")
    orphans = f.join(a, (F.col("f.catalog_id") == F.col("a.catalog_id")) & (F.col("f.filename") == F.col("a.filename"))
                     & F.col("f.collection_id").eqNullSafe(F.col("a.collection_id")), "left_anti")
    found = finding("stuck_pending", stuck, F.col("asset_id"), nothing) \
        .unionByName(finding("ghost_row", ghosts, F.col("asset_id"), nothing)) \
        .unionByName(finding("orphan_blob", orphans, nothing, F.col("path")))
    target = out or run_folder(spark, "listing_reconcile")
    found.write.parquet(f"{target}/findings")
    found = spark.read.parquet(f"{target}/findings")
    counted = files.select("catalog_id", F.lit("listed_files").alias("kind")) \
        .unionByName(assets.select("catalog_id", F.lit("assets_compared").alias("kind"))).unionByName(found.select("catalog_id", "kind"))
    counted.groupBy("catalog_id", "kind").agg(F.count(F.lit(1)).alias("total")).write.parquet(f"{target}/totals")
    return found


LISTING_RECONCILE_SQL = """
WITH a AS (SELECT * FROM assets WHERE status <> 'deleted'),
f AS (SELECT split_part(path, '/', 1) AS catalog_id, regexp_extract(path, '[^/]*$') AS filename, path,
        CASE WHEN regexp_matches(path, '^[^/]*/collections/[^/]+/.') THEN split_part(path, '/', 3) END AS collection_id
      FROM storage_listing WHERE contains(path, '/') AND NOT ends_with(path, '/'))
SELECT 'stuck_pending' AS kind, catalog_id, collection_id, asset_id, filename, NULL AS path FROM a
WHERE kind = 'physical' AND status = 'pending' AND created_at < TIMESTAMPTZ '2025-03-31 23:00:00+00'
UNION ALL
SELECT 'ghost_row', catalog_id, collection_id, asset_id, filename, NULL FROM a
WHERE kind = 'physical' AND status = 'active' AND uri <> '' AND filename <> ''
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.catalog_id = a.catalog_id AND f.filename = a.filename)
UNION ALL
SELECT 'orphan_blob', catalog_id, collection_id, NULL, filename, path FROM f
WHERE NOT EXISTS (SELECT 1 FROM a WHERE f.catalog_id = a.catalog_id AND f.filename = a.filename
                  AND f.collection_id IS NOT DISTINCT FROM a.collection_id)
"""


def asset_purge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Deleted and failed assets with the outcome of their purge.

    An owned asset stays while a reference without an end and without cascading delete
    holds it. The table without the purged assets and the blocking references are written."""
    prepare(spark)
    assets = read_table(spark, base, "assets")
    holds = F.filter("used_by", lambda r: (~r["cascade_delete"]) & r["valid_until"].isNull())
    blocking = F.when(F.coalesce(F.col("owned_by") != "", F.lit(False)), holds)
    number = F.coalesce(F.when(blocking.isNotNull(), F.size(blocking)), F.lit(0)).cast("long")
    outcome = F.when(F.col("status").isin("deleted", "failed"), F.when(number > 0, "refused").otherwise("deleted"))
    judged = assets.withColumns({"_outcome": outcome, "_number": number, "_blocking": blocking})
    target = out or run_folder(spark, "asset_purge")
    judged.filter(~F.col("_outcome").eqNullSafe("deleted")).select(assets.columns).write.parquet(f"{target}/assets")
    judged.filter("_outcome = 'refused'").select("asset_id", F.explode("_blocking").alias("reference")) \
        .select("asset_id", "reference.*").write.parquet(f"{target}/blocking_references")
    return judged.filter("_outcome is not null").select(
        "asset_id", "catalog_id", F.col("_number").alias("blocking_references"), F.col("_outcome").alias("outcome"))


ASSET_PURGE_SQL = """
WITH c AS (SELECT asset_id, catalog_id, CASE WHEN owned_by <> '' THEN
             coalesce(len(list_filter(used_by, lambda r: NOT r.cascade_delete AND r.valid_until IS NULL)), 0) ELSE 0 END AS n
           FROM assets WHERE status IN ('deleted', 'failed'))
SELECT asset_id, catalog_id, CAST(n AS BIGINT) AS blocking_references, CASE WHEN n > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM c
"""


def building_measures(spark: SparkSession, base: str) -> DataFrame:
    """Surface, volume and their ratio of every building, in metres; null where its model's reference
    system is unknown or its surfaces can't be measured."""
    prepare(spark)
    b = read_table(spark, base, "buildings") \
        .withColumn("epsg", F.regexp_extract("reference_system", r"EPSG(?:/[^/]*/|::)([0-9]+)", 1))
    mercator = F.col("epsg") == "3857"

    def real(vertex: Column, i: int) -> Column:
        return F.get(vertex, i) * F.coalesce(F.get("scale", i), F.lit(1.0)) + F.coalesce(F.get("translate", i), F.lit(0.0))

    def position(vertex: Column) -> Column:
        x, y = real(vertex, 0), real(vertex, 1)
        lon, lat = geo.web_mercator_inverse(x, y)
        return F.struct(F.when(mercator, lon).otherwise(x).alias("lon"), F.when(mercator, lat).otherwise(y).alias("lat"),
                        F.coalesce(real(vertex, 2), F.lit(0.0)).alias("height"))

    # Degrees come first, as each is used several times in a place.
    places = F.transform(F.transform("vertices", position), lambda p: F.array(*geo.ecef(p["lon"], p["lat"], p["height"])))
    known = F.when(F.col("epsg").isin("4326", "3857"), places)
    flat = F.forall("vertices", lambda v: F.get(v, 2).isNull())
    measures = solid_measures(known, F.col("boundaries"))
    volume = F.when(F.col("m.surface_area").isNotNull(), F.coalesce("m.volume", F.when(F.col("flat"), F.lit(0.0))))
    return b.select("building_id", measures.alias("m"), flat.alias("flat")) \
        .select("building_id", "m.surface_area", volume.alias("volume")) \
        .withColumn("surface_to_volume", F.when(F.col("volume") > 0, F.col("surface_area") / F.col("volume")))


def building_bounds(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """3-D bounds of every building from its integer vertices, in the model's own reference
    system; a flat building rises to its stated height. Merged bounds per model are written."""
    prepare(spark)
    b = read_table(spark, base, "buildings")
    points = F.filter("vertices", lambda v: F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull())

    def axis(i: int) -> Column:
        scale, shift = F.coalesce(F.get("scale", i), F.lit(1.0)), F.coalesce(F.get("translate", i), F.lit(0.0))
        return F.transform(F.array_compact(F.transform(F.col("_points"), lambda v: F.get(v, i))), lambda v: v * scale + shift)

    epsg = F.regexp_extract("reference_system", r"EPSG(?:/[^/]*/|::)([0-9]+)", 1).try_cast("int")
    height = F.greatest(F.coalesce(J.number_value(J.parse("attributes"), "height"), F.lit(0.0)), F.lit(0.0))
    at = b.withColumn("_points", points).filter(F.size("_points") > 0) \
        .select("building_id", "model_id", epsg.alias("epsg"), *[axis(i).alias(c) for i, c in enumerate("xyz")], height.alias("_h"))
    flat = F.size("z") == 0
    bounds = at.select("building_id", "model_id", "epsg", F.array_min("x").alias("min_x"), F.array_min("y").alias("min_y"),
                       F.when(flat, F.lit(0.0)).otherwise(F.array_min("z")).alias("min_z"),
                       F.array_max("x").alias("max_x"), F.array_max("y").alias("max_y"),
                       F.when(flat, F.col("_h")).otherwise(F.array_max("z")).alias("max_z"))
    lows, highs = [f"min_{c}" for c in "xyz"], [f"max_{c}" for c in "xyz"]
    bounds.groupBy("model_id").agg(*[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs]) \
        .write.parquet(f"{out or run_folder(spark, 'building_bounds')}/models")
    return bounds


BUILDING_BOUNDS_SQL = """
WITH v AS (SELECT *, unnest(vertices) AS p FROM buildings),
r AS (SELECT building_id, p[1] * coalesce(scale[1], 1) + coalesce(translate[1], 0) AS x,
        p[2] * coalesce(scale[2], 1) + coalesce(translate[2], 0) AS y, p[3] * coalesce(scale[3], 1) + coalesce(translate[3], 0) AS z
      FROM v WHERE p[1] IS NOT NULL AND p[2] IS NOT NULL),
m AS (SELECT building_id, min(x) x0, min(y) y0, min(z) z0, max(x) x1, max(y) y1, max(z) z1 FROM r GROUP BY building_id),
h AS (SELECT *, CASE WHEN json_valid(attributes) AND json_type(attributes::JSON, '$.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN greatest(CAST(attributes::JSON->'height' AS DOUBLE), 0) ELSE 0 END AS h FROM buildings)
SELECT building_id, model_id, TRY_CAST(regexp_extract(reference_system, 'EPSG(/[^/]*/|::)([0-9]+)', 2) AS INT) AS epsg,
  x0 AS min_x, y0 AS min_y, coalesce(z0, 0) AS min_z, x1 AS max_x, y1 AS max_y, coalesce(z1, h) AS max_z
FROM m JOIN h USING (building_id)
"""
