"""Tile jobs over the features table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.operators import tiles as T
from terracat.operators.partition_tree import partition_tree
from terracat.plans.sqlbits import tile_x_sql, tile_y_sql
from terracat.session import prepare
from terracat.sources.tables import live, read_table


def _features(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "features")


def tile_cover(spark: SparkSession, base: str) -> DataFrame:
    """Every zoom 8-10 tile covered by each live feature's bbox."""
    f = live(_features(spark, base)).filter(F.col("bbox").isNotNull()).select("feature_uid", "bbox")
    return T.cover_tiles(f, F.col("bbox"), [8, 9, 10]).select("feature_uid", "z", "x", "y")


def _box_tiles_sql(z: int) -> str:
    xs = [tile_x_sql("least(bbox.xmin, bbox.xmax)", z), tile_x_sql("greatest(bbox.xmin, bbox.xmax)", z)]
    ys = [tile_y_sql("greatest(bbox.ymin, bbox.ymax)", z), tile_y_sql("least(bbox.ymin, bbox.ymax)", z)]
    return (f"SELECT feature_uid, {z} AS z, unnest(range({xs[0]}, {xs[1]} + 1)) AS x, {ys[0]} AS y0, {ys[1]} AS y1 "
            f"FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND bbox IS NOT NULL")


TILE_COVER_SQL = f"""
WITH t AS ({_box_tiles_sql(8)} UNION ALL {_box_tiles_sql(9)} UNION ALL {_box_tiles_sql(10)})
SELECT feature_uid, z, x, unnest(range(y0, y1 + 1)) AS y FROM t
"""

ZOOM_CAP = 4096


def zoom_clamp(spark: SparkSession, base: str) -> DataFrame:
    """Highest zoom (0-16) whose cumulative covered-tile count stays within 4096."""
    f = live(_features(spark, base)).filter(F.col("bbox").isNotNull()).select("feature_uid", "bbox")
    return T.clamp_zoom(f, "bbox", 16, ZOOM_CAP).select("feature_uid", "max_zoom", "tiles")


def tile_feature_counts(spark: SparkSession, base: str) -> DataFrame:
    """Features per tile at zooms 0, 4 and 8 with the zoom's cap and a truncation flag."""
    f = live(_features(spark, base)).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    t = f.select(F.explode(F.array(F.lit(0), F.lit(4), F.lit(8))).alias("z"), "lon", "lat")
    t = t.select("z", geo.tile_x_dyn(F.col("lon"), F.col("z")).alias("x"), geo.tile_y_dyn(F.col("lat"), F.col("z")).alias("y"))
    c = t.groupBy("z", "x", "y").agg(F.count(F.lit(1)).alias("features"))
    cap = T.cap_for_zoom(F.col("z"))
    return c.select("z", "x", "y", "features", F.least(F.col("features"), cap).cast("long").alias("kept"),
                    (F.col("features") > cap).alias("truncated"))


TILE_FEATURE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT {z} AS z, {tile_x_sql('lon', z)} AS x, {tile_y_sql('lat', z)} AS y, count(*) AS features,
        least(count(*), {cap}) AS kept, count(*) > {cap} AS truncated
        FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND lon IS NOT NULL AND lat IS NOT NULL
        GROUP BY 1, 2, 3""" for z, cap in [(0, 20000), (4, 50000), (8, 200000)])

SELECTION_ZOOM = 12
RANK_FLOOR = 20
TILE_CAP = 3


def tile_feature_selection(spark: SparkSession, base: str) -> DataFrame:
    """Per zoom-12 tile of parcels: sub-pixel polygons dropped, rank floor, top 3 by rank."""
    z = SELECTION_ZOOM
    f = live(_features(spark, base)).filter((F.col("collection_id") == "parcels") & F.col("bbox").isNotNull())
    pixel = 360.0 / (1 << z) / 256
    b = F.col("bbox")
    sub_pixel = (F.col("geom_type") == "Polygon") & ((b["xmax"] - b["xmin"]) < pixel) & ((b["ymax"] - b["ymin"]) < pixel)
    f = f.filter(~F.coalesce(sub_pixel, F.lit(False)) & (F.col("rank").isNull() | (F.col("rank") >= RANK_FLOOR)))
    cx, cy = (b["xmin"] + b["xmax"]) / 2, (b["ymin"] + b["ymax"]) / 2
    t = f.select(F.lit(z).alias("z"), geo.tile_x(cx, z).alias("x"), geo.tile_y(cy, z).alias("y"), "feature_uid", "rank")
    top = T.top_per_group(t, ["z", "x", "y"], [F.col("rank").desc_nulls_last(), F.col("feature_uid").asc()], TILE_CAP)
    return top.select("z", "x", "y", "feature_uid", F.col("pos").cast("int"))


TILE_FEATURE_SELECTION_SQL = f"""
WITH f AS (SELECT * FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND collection_id = 'parcels'
           AND bbox IS NOT NULL
           AND NOT coalesce(geom_type = 'Polygon' AND bbox.xmax - bbox.xmin < {360.0 / 4096 / 256!r}
                            AND bbox.ymax - bbox.ymin < {360.0 / 4096 / 256!r}, false)
           AND (rank IS NULL OR rank >= 20)),
t AS (SELECT 12 AS z, {tile_x_sql('(bbox.xmin + bbox.xmax) / 2', 12)} AS x, {tile_y_sql('(bbox.ymin + bbox.ymax) / 2', 12)} AS y,
        feature_uid, rank FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY z, x, y ORDER BY rank DESC NULLS LAST, feature_uid) AS pos FROM t)
SELECT z, x, y, feature_uid, CAST(pos AS INT) AS pos FROM r WHERE pos <= 3
"""

PRESEED_ZOOMS = [0, 1, 2, 3]
PRESEED_FORMATS = ["mvt", "geojson"]


def tile_preseed_plan(spark: SparkSession, base: str) -> DataFrame:
    """Every tile and format of each collection's live extent over zooms 0-3."""
    f = live(_features(spark, base)).filter(F.col("bbox").isNotNull())
    ext = f.groupBy("catalog_id", "collection_id").agg(
        F.struct(F.min("bbox.xmin").alias("xmin"), F.min("bbox.ymin").alias("ymin"),
                 F.max("bbox.xmax").alias("xmax"), F.max("bbox.ymax").alias("ymax")).alias("ext"))
    tiles = T.cover_tiles(ext, F.col("ext"), PRESEED_ZOOMS)
    return tiles.select("catalog_id", "collection_id", "z", "x", "y",
                        F.explode(F.array(*[F.lit(v) for v in PRESEED_FORMATS])).alias("format"))


def spatial_partition_tree(spark: SparkSession, base: str) -> DataFrame:
    """Leaf path of each live feature in a widest-axis midpoint split tree (leaves <= 10,000 items)."""
    f = live(_features(spark, base)).filter(F.col("bbox").isNotNull()).select("feature_uid", "bbox")
    return partition_tree(f, "feature_uid", max_items=10_000, max_depth=20)
