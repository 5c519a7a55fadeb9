"""Further jobs over the catalog tables: a WKB point reader, a CSV export with
WKT geometry, the unknown-key overflow projection and a byte-budget tile cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J
from terracat.operators import tiles as T
from terracat.plans.sqlbits import tile_x_sql, tile_y_sql
from terracat.session import prepare, run_folder
from terracat.sources.tables import live, read_table


def _features(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "features")


def wkb_points_read(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Live point features written as Parquet with WKB geometry, then read back and decoded.

    The reader finds the geometry column by name and decodes WKB points with
    column byte slicing; the law is that decoding returns lon and lat bit for bit.
    """
    f = live(_features(spark, base)).filter((F.col("geom_type") == "Point") & F.col("lon").isNotNull()
                                            & F.col("lat").isNotNull())
    target = out or run_folder(spark, "wkb_points_read")
    f.select("feature_uid", geo.point_wkb(F.col("lon"), F.col("lat")).alias("geometry")).write.mode("overwrite").parquet(target)
    back = spark.read.parquet(target)
    p = geo.wkb_point(F.col("geometry"))
    return back.select("feature_uid", p["lon"].alias("lon"), p["lat"].alias("lat"))


WKB_POINTS_READ_SQL = """
SELECT feature_uid, lon, lat FROM features
WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND geom_type = 'Point' AND lon IS NOT NULL AND lat IS NOT NULL
"""

CSV_PROPERTIES = ["name", "landuse", "height", "population"]


def feature_export_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Live features of city-parcels as CSV: chosen properties as columns plus geometry_wkt, read back."""
    f = live(_features(spark, base)).filter(F.col("catalog_id") == "city-parcels")
    v = J.parse("properties")
    rows = f.select("feature_uid", *[J.text_value(v, k).alias(k) for k in CSV_PROPERTIES],
                    geo.wkt(F.col("geom_type"), F.col("lon"), F.col("lat"), F.col("rings")).alias("geometry_wkt"))
    target = out or run_folder(spark, "feature_export_csv")
    # Blanks at the ends of a value belong to it.
    plain = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.mode("overwrite").options(**plain).csv(target)
    schema = "feature_uid string, " + ", ".join(f"{k} string" for k in CSV_PROPERTIES) + ", geometry_wkt string"
    return spark.read.options(**plain).schema(schema).csv(target)


# Members of a feature's properties known to the collection schema; reserved
# structural members are dropped, everything else moves to the overflow map.
KNOWN_PROPERTIES = ["name", "landuse", "height", "population", "tags"]
RESERVED_MEMBERS = ["id", "type", "geometry", "bbox", "links", "assets"]


def properties_overflow(spark: SparkSession, base: str) -> DataFrame:
    """Split properties into known members and an ``extras`` map of the rest, with the
    overflow flattened to one searchable text (values in key order)."""
    f = _features(spark, base)
    members = F.transform_values(F.from_json("properties", "map<string,variant>"), lambda k, x: F.to_json(x))
    known = F.map_filter(members, lambda k, x: k.isin(*KNOWN_PROPERTIES))
    extras = F.map_filter(members, lambda k, x: ~k.isin(*KNOWN_PROPERTIES) & ~k.isin(*RESERVED_MEMBERS))
    text = F.concat_ws(" ", F.transform(F.array_sort(F.map_entries("extras")), lambda e: F.regexp_replace(e["value"], r'^"|"$', "")))
    return f.select("feature_uid", known.alias("known"), extras.alias("extras")) \
        .select("feature_uid", "known", "extras", text.alias("overflow_text"))


TILE_BYTE_BUDGET = 1 << 20
TILE_ZOOM = 10


def tile_byte_budget(spark: SparkSession, base: str) -> DataFrame:
    """Per zoom-10 tile, the features kept under the zoom's feature cap and a 1 MiB byte target:
    limit = min(cap, floor(budget / mean feature bytes)), filled by rank (highest first) then id."""
    f = live(_features(spark, base)).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    z = TILE_ZOOM
    t = f.select(F.lit(z).alias("z"), geo.tile_x(F.col("lon"), z).alias("x"), geo.tile_y(F.col("lat"), z).alias("y"),
                 "feature_uid", "rank", F.coalesce(F.octet_length("properties"), F.lit(0)).alias("bytes"))
    stats = t.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("n"), F.avg("bytes").alias("avg_bytes"))
    cap = T.cap_for_zoom(F.col("z"))
    limit = F.least(cap.cast("long"), F.floor(F.lit(float(TILE_BYTE_BUDGET)) / F.greatest(F.col("avg_bytes"), F.lit(1.0))))
    stats = stats.withColumn("limit", limit)
    # First cut every tile at the largest cap (a literal bound, which Spark applies
    # as a group limit before the shuffle once the optimizer's threshold allows a
    # limit that large), then at the tile's own limit.
    max_cap = max(T.TILE_FEATURE_CAPS.values())
    order = [F.col("rank").desc_nulls_last(), F.col("feature_uid").asc()]
    top = T.top_per_group(t, ["z", "x", "y"], order, max_cap)
    ranked = top.join(stats.select("z", "x", "y", "limit"), ["z", "x", "y"])
    return ranked.filter(F.col("pos") <= F.col("limit")).select("z", "x", "y", "feature_uid", F.col("pos").cast("int"),
                                                                F.col("limit").cast("long").alias("tile_limit"))


TILE_BYTE_BUDGET_SQL = f"""
WITH t AS (SELECT 10 AS z, {tile_x_sql('lon', 10)} AS x, {tile_y_sql('lat', 10)} AS y, feature_uid, rank,
             coalesce(strlen(properties), 0) AS bytes
           FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND lon IS NOT NULL AND lat IS NOT NULL),
s AS (SELECT z, x, y, least(200000, floor(1048576.0 / greatest(avg(bytes), 1.0))) AS lim FROM t GROUP BY z, x, y),
r AS (SELECT t.z, t.x, t.y, t.feature_uid, s.lim,
        row_number() OVER (PARTITION BY t.z, t.x, t.y ORDER BY t.rank DESC NULLS LAST, t.feature_uid) AS pos
      FROM t JOIN s ON t.z = s.z AND t.x = s.x AND t.y = s.y)
SELECT z, x, y, feature_uid, CAST(pos AS INT) AS pos, CAST(lim AS BIGINT) AS tile_limit FROM r WHERE pos <= lim
"""


# Coordinate budget per geometry and the grid sizes tried in order (degrees).
GEOMETRY_BUDGET_BYTES = 256
SNAP_LADDER = [1e-6, 1e-5, 1e-4, 1e-3, 1e-2]


def geometry_budget_fit(spark: SparkSession, base: str) -> DataFrame:
    """Each ring fitted to a 256-byte GeoJSON coordinate budget: kept, snapped to the
    first grid size that fits, or replaced by its bounding box."""
    from terracat.operators import geometry as G
    f = _features(spark, base).filter(F.col("rings").isNotNull()) \
        .select("feature_uid", "rings", G.geojson_ring_bytes(F.col("rings")).alias("_b"))
    fits = f.filter(F.col("_b") <= GEOMETRY_BUDGET_BYTES).select(
        "feature_uid", F.lit("original").alias("mode"), F.lit(None).cast("double").alias("tolerance"),
        F.size("rings").alias("vertex_count"), F.col("_b").alias("bytes"))
    # Only rings over the budget go through the ladder; each snapped variant is
    # projected once and then measured.
    rest = f.filter(F.col("_b") > GEOMETRY_BUDGET_BYTES)
    snapped = rest.select("feature_uid", "rings", *[G.snap_to_grid(F.col("rings"), t).alias(f"_s{i}")
                                                    for i, t in enumerate(SNAP_LADDER)])
    sized = snapped.select("*", *[G.geojson_ring_bytes(F.col(f"_s{i}")).alias(f"_n{i}") for i in range(len(SNAP_LADDER))])
    fit = G.fit_to_budget(F.col("rings"), GEOMETRY_BUDGET_BYTES, SNAP_LADDER,
                          snapped=[(F.col(f"_s{i}"), F.col(f"_n{i}")) for i in range(len(SNAP_LADDER))])
    laddered = sized.select("feature_uid", fit.alias("fit")).select(
        "feature_uid", "fit.mode", "fit.tolerance", F.size("fit.rings").alias("vertex_count"),
        G.geojson_ring_bytes(F.col("fit.rings")).alias("bytes"))
    return fits.unionByName(laddered)


def collection_search(spark: SparkSession, base: str, q: str = "parc",
                      box: tuple[float, float, float, float] = (-20.0, 30.0, 40.0, 60.0)) -> DataFrame:
    """Collections whose id contains q (case-insensitive) and whose live extent
    intersects the box, with their item counts, across all catalogs."""
    from terracat.operators import aggregations as A
    from terracat.operators import search as S
    ext = A.spatial_temporal_extent(live(_features(spark, base)),
                                    ["catalog_id", "collection_id"])
    minx, miny, maxx, maxy = geo.validate_bbox(box)
    hit = S.contains_ci(F.col("collection_id"), q) & (F.col("xmin") <= maxx) & (F.col("xmax") >= minx) \
        & (F.col("ymin") <= maxy) & (F.col("ymax") >= miny)
    return ext.filter(hit).select("catalog_id", "collection_id", "item_count", "xmin", "ymin", "xmax", "ymax")


COLLECTION_SEARCH_SQL = """
WITH e AS (SELECT catalog_id, collection_id, count(*) AS item_count, min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin,
                  max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
           FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL GROUP BY ALL)
SELECT * FROM e WHERE contains(lower(collection_id), 'parc') AND xmin <= 40.0 AND xmax >= -20.0 AND ymin <= 60.0 AND ymax >= 30.0
"""
