"""Web-map tile operators: covering tiles of boxes, zoom clamping, per-tile
counts with caps, rank-capped feature selection and pre-seed plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.functions import geo

# Feature cap per tile by zoom bracket: key = smallest zoom of the bracket.
TILE_FEATURE_CAPS = {0: 20_000, 4: 50_000, 8: 200_000}


def cap_for_zoom(z: Column) -> Column:
    out = None
    for zmin in sorted(TILE_FEATURE_CAPS, reverse=True):
        cond = z >= zmin
        out = F.when(cond, F.lit(TILE_FEATURE_CAPS[zmin])) if out is None else out.when(cond, F.lit(TILE_FEATURE_CAPS[zmin]))
    return out


def cover_tiles(df: DataFrame, box: Column, zooms: list[int]) -> DataFrame:
    """Explode each row into every (z, x, y) its box covers at the given zooms.

    Reversed corners are swapped and coordinates clamped before the tile maths;
    corner indices are computed once at the highest zoom and shifted down.
    """
    zmax = max(zooms)
    b = geo.normalized_box(box["xmin"], box["ymin"], box["xmax"], box["ymax"])
    out = df.withColumn("_box", geo.box_corner_indices(b, zmax)).withColumn("z", F.explode(F.array(*[F.lit(z) for z in zooms])))
    out = out.withColumn("_r", geo.box_tile_range(F.col("_box"), F.col("z"), max_zoom=zmax))
    out = out.withColumn("x", F.explode(F.sequence(F.col("_r.x0"), F.col("_r.x1"))))
    out = out.withColumn("y", F.explode(F.sequence(F.col("_r.y0"), F.col("_r.y1"))))
    return out.drop("_box", "_r")


def clamp_zoom(df: DataFrame, box: str, max_zoom: int, cap: int, min_zoom: int = 0) -> DataFrame:
    """Add ``max_zoom`` and ``tiles``: the largest zoom whose cumulative tile count over
    zooms min..z stays within ``cap`` (never below ``min_zoom``), and that count.

    The box corners' tile indices are computed once at ``max_zoom`` as plain
    columns; each zoom's count is then a shift of those, and the zooms are
    unrolled into columns so the whole projection stays in generated code.
    """
    b = F.col(box)
    lo_x, hi_x = F.least(b["xmin"], b["xmax"]), F.greatest(b["xmin"], b["xmax"])
    lo_y, hi_y = F.least(b["ymin"], b["ymax"]), F.greatest(b["ymin"], b["ymax"])
    corners = df.select("*", geo._index_at(geo._x_fraction(lo_x), max_zoom).alias("_x0"),
                        geo._index_at(geo._x_fraction(hi_x), max_zoom).alias("_x1"),
                        geo._index_at(geo._y_fraction(hi_y), max_zoom).alias("_y0"),
                        geo._index_at(geo._y_fraction(lo_y), max_zoom).alias("_y1"))
    zooms = list(range(min_zoom, max_zoom + 1))
    running = []
    for z in zooms:
        k = max_zoom - z
        n = ((F.shiftright("_x1", k) - F.shiftright("_x0", k) + 1)
             * (F.shiftright("_y1", k) - F.shiftright("_y0", k) + 1)).cast("long")
        running.append(n if not running else running[-1] + n)
    cum = corners.select(*df.columns, *[c.alias(f"_c{z}") for z, c in zip(zooms, running)])
    fits = sum((F.col(f"_c{z}") <= cap).cast("int") for z in zooms)
    best = F.greatest(fits - 1 + min_zoom, F.lit(min_zoom))
    out = cum.select(*df.columns, best.alias("max_zoom"), F.array(*[F.col(f"_c{z}") for z in zooms]).alias("_cums"))
    return out.select(*df.columns, F.col("max_zoom").cast("int").alias("max_zoom"),
                      F.element_at("_cums", F.col("max_zoom") - min_zoom + 1).alias("tiles"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """First k rows of each group by ``order`` with their 1-based position.

    Written as row_number <= k so Spark plans a group limit on both sides of the
    shuffle (WindowGroupLimit): a hot group is cut to k rows per task before it moves.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).filter(F.col(pos_col) <= k)


def tile_corners(box: Column, zoom: int) -> Column:
    """Corner tile indices of a box at ``zoom`` (null box stays null); project this into
    a column before ``tile_array`` so the per-tile lambdas only read its fields."""
    b = geo.box_corner_indices(geo.normalized_box(box["xmin"], box["ymin"], box["xmax"], box["ymax"]), zoom)
    return F.when(box.isNotNull(), b)


def tile_array(corners: Column, zoom: int) -> Column:
    """array<struct<z,x,y>> of the tiles spanned by ``tile_corners`` (empty when null)."""
    r = geo.box_tile_range(corners, zoom, max_zoom=zoom)
    tiles = F.flatten(F.transform(F.sequence(r["x0"], r["x1"]), lambda x: F.transform(
        F.sequence(r["y0"], r["y1"]), lambda y: F.struct(F.lit(zoom).alias("z"), x.alias("x"), y.alias("y")))))
    return F.when(corners.isNotNull(), tiles).otherwise(F.array().cast("array<struct<z:int,x:int,y:int>>"))
