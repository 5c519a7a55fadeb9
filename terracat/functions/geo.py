"""Geometry as Column expressions: points, boxes and ring arrays.

Geometries are plain columns: ``lon``/``lat`` doubles for points, a
``bbox struct<xmin,ymin,xmax,ymax>`` and ``rings array<struct<x,y>>`` for paths
and outer rings. Every function below builds a JVM expression (higher-order
array functions for rings), so whole-stage code generation covers it and no
Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web-tile latitude limit, where the Mercator square ends.
MAX_MERCATOR_LAT = 85.0511287798
# Mean Earth radius used for great-circle distances, metres.
EARTH_RADIUS_M = 6371008.8
# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# Base-32 alphabet of the geohash encoding.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_c(c), F.lit(lo)), F.lit(hi))


# ---------------------------------------------------------------- web tiles
def tile_x(lon, z: int) -> Column:
    """Slippy-map tile column of a longitude at zoom ``z`` (lon clamped to +-180)."""
    n = 1 << z
    x = F.floor((clamp(lon, -180.0, 180.0) + 180.0) / 360.0 * n)
    return clamp(x, 0, n - 1).cast("int")


def tile_y(lat, z: int, use_log_form: bool = False) -> Column:
    """Slippy-map tile row of a latitude at zoom ``z`` (lat clamped to the Mercator limit).

    ``asinh(tan(lat))`` and ``ln(tan(lat) + sec(lat))`` are the same function; the
    flag picks the spelling so results agree bit for bit with either convention.
    """
    n = 1 << z
    rad = F.radians(clamp(lat, -MAX_MERCATOR_LAT, MAX_MERCATOR_LAT))
    merc = F.log(F.tan(rad) + 1.0 / F.cos(rad)) if use_log_form else F.asinh(F.tan(rad))
    y = F.floor((1.0 - merc / math.pi) / 2.0 * n)
    return clamp(y, 0, n - 1).cast("int")


def tile_x_dyn(lon, z) -> Column:
    """``tile_x`` with the zoom as a column (for exploded zoom ranges)."""
    n = F.pow(F.lit(2.0), _c(z))
    x = F.floor((clamp(lon, -180.0, 180.0) + 180.0) / 360.0 * n)
    return F.least(F.greatest(x, F.lit(0)), n - 1).cast("int")


def tile_y_dyn(lat, z) -> Column:
    n = F.pow(F.lit(2.0), _c(z))
    rad = F.radians(clamp(lat, -MAX_MERCATOR_LAT, MAX_MERCATOR_LAT))
    y = F.floor((1.0 - F.asinh(F.tan(rad)) / math.pi) / 2.0 * n)
    return F.least(F.greatest(y, F.lit(0)), n - 1).cast("int")


def normalized_box(xmin, ymin, xmax, ymax) -> Column:
    """Box with reversed corners swapped: struct<xmin,ymin,xmax,ymax>."""
    return F.struct(
        F.least(_c(xmin), _c(xmax)).alias("xmin"),
        F.least(_c(ymin), _c(ymax)).alias("ymin"),
        F.greatest(_c(xmin), _c(xmax)).alias("xmax"),
        F.greatest(_c(ymin), _c(ymax)).alias("ymax"),
    )


def _x_fraction(lon) -> Column:
    return (clamp(lon, -180.0, 180.0) + 180.0) / 360.0


def _y_fraction(lat) -> Column:
    rad = F.radians(clamp(lat, -MAX_MERCATOR_LAT, MAX_MERCATOR_LAT))
    return (1.0 - F.asinh(F.tan(rad)) / math.pi) / 2.0


def _index_at(fraction: Column, z: int) -> Column:
    n = 1 << z
    return F.least(F.greatest(F.floor(fraction * float(n)), F.lit(0)), F.lit(n - 1)).cast("long")


def box_tile_range(box: Column, z, max_zoom: int | None = None) -> Column:
    """struct<x0,x1,y0,y1> of the tiles a (normalized) box covers at zoom ``z``.

    ``z`` may be an int or a column. With ``max_zoom`` the corner indices are
    computed once at that zoom and shifted down to ``z``: scaling by a power of
    two is exact in floating point, so floor(f * 2^z) equals
    floor(f * 2^max) >> (max - z). y0 comes from the top edge (ymax).
    """
    if max_zoom is None:
        zc = z if isinstance(z, Column) else F.lit(z)
        return F.struct(
            tile_x_dyn(box["xmin"], zc).alias("x0"),
            tile_x_dyn(box["xmax"], zc).alias("x1"),
            tile_y_dyn(box["ymax"], zc).alias("y0"),
            tile_y_dyn(box["ymin"], zc).alias("y1"),
        )
    shift = (F.lit(max_zoom) - (z if isinstance(z, Column) else F.lit(z))).cast("int")

    def down(c: Column) -> Column:
        return F.call_function("shiftright", c, shift).cast("int")

    return F.struct(down(box["_x0"]).alias("x0"), down(box["_x1"]).alias("x1"),
                    down(box["_y0"]).alias("y0"), down(box["_y1"]).alias("y1"))


def box_corner_indices(box: Column, max_zoom: int) -> Column:
    """Tile indices of a normalized box's corners at ``max_zoom`` plus the box itself,
    for use with ``box_tile_range(..., max_zoom=...)``."""
    return F.struct(box["xmin"].alias("xmin"), box["ymin"].alias("ymin"), box["xmax"].alias("xmax"),
                    box["ymax"].alias("ymax"),
                    _index_at(_x_fraction(box["xmin"]), max_zoom).alias("_x0"),
                    _index_at(_x_fraction(box["xmax"]), max_zoom).alias("_x1"),
                    _index_at(_y_fraction(box["ymax"]), max_zoom).alias("_y0"),
                    _index_at(_y_fraction(box["ymin"]), max_zoom).alias("_y1"))


def box_tile_count(rng: Column) -> Column:
    return ((rng["x1"] - rng["x0"] + 1).cast("long") * (rng["y1"] - rng["y0"] + 1).cast("long"))


# ------------------------------------------------------------------ geohash
def geohash(lon, lat, precision: int) -> Column:
    """Standard geohash of a point as a string of ``precision`` characters.

    Longitude takes the even bits, latitude the odd ones, most significant first.
    A cell index per axis is ``floor((v - lo) / span * 2^bits)`` (a value on a
    split goes to the upper half), clamped so the upper bound stays in the last
    cell. Each character is assembled directly from its five interleaved bits,
    so every cell index is referenced once per bit and nothing is recomputed.
    """
    total = 5 * precision
    nlon = (total + 1) // 2
    nlat = total // 2
    lon_idx = F.least(F.floor((_c(lon) + 180.0) / 360.0 * float(1 << nlon)),
                      F.lit((1 << nlon) - 1)).cast("long")
    lat_idx = F.least(F.floor((_c(lat) + 90.0) / 180.0 * float(1 << nlat)),
                      F.lit((1 << nlat) - 1)).cast("long")
    letters = F.array(*[F.lit(ch) for ch in GEOHASH_ALPHABET])
    chars = []
    for i in range(precision):
        value = None
        for j in range(5):
            b = 5 * i + j
            src, nbits = (lon_idx, nlon) if b % 2 == 0 else (lat_idx, nlat)
            bit = F.shiftleft(F.shiftright(src, nbits - 1 - b // 2).bitwiseAND(1), 4 - j)
            value = bit if value is None else value.bitwiseOR(bit)
        chars.append(F.element_at(letters, (value + 1).cast("int")))
    return F.concat(*chars)


# -------------------------------------------------------------- distances
def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    # Differences are taken in degrees first: nearby doubles subtract exactly.
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlmb = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def web_mercator(lon, lat) -> tuple[Column, Column]:
    """WGS84 degrees to Web Mercator metres (EPSG:3857), latitude clamped."""
    x = F.lit(WGS84_A) * F.radians(_c(lon))
    rad = F.radians(clamp(lat, -MAX_MERCATOR_LAT, MAX_MERCATOR_LAT))
    y = F.lit(WGS84_A) * F.log(F.tan(F.lit(math.pi / 4) + rad / 2))
    return x, y


def web_mercator_inverse(x, y) -> tuple[Column, Column]:
    lon = F.degrees(_c(x) / WGS84_A)
    lat = F.degrees(2 * F.atan(F.exp(_c(y) / WGS84_A)) - math.pi / 2)
    return lon, lat


def ecef(lon_deg, lat_deg, h):
    """Earth-centred x, y, z in metres of a WGS84 position with its height above the ellipsoid."""
    e2 = WGS84_F * (2 - WGS84_F)
    lam, phi = F.radians(lon_deg), F.radians(lat_deg)
    n = F.lit(WGS84_A) / F.sqrt(1 - e2 * F.pow(F.sin(phi), 2))
    x = (n + h) * F.cos(phi) * F.cos(lam)
    y = (n + h) * F.cos(phi) * F.sin(lam)
    z = (n * (1 - e2) + h) * F.sin(phi)
    return x, y, z


def _ecef_const(lon_deg: float, lat_deg: float, h: float):
    e2 = WGS84_F * (2 - WGS84_F)
    lam, phi = math.radians(lon_deg), math.radians(lat_deg)
    n = WGS84_A / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    return ((n + h) * math.cos(phi) * math.cos(lam), (n + h) * math.cos(phi) * math.sin(lam),
            (n * (1 - e2) + h) * math.sin(phi))


def enu(lon, lat, h, ref_lon: float, ref_lat: float, ref_h: float = 0.0):
    """Geodetic position to local east/north/up metres around a reference point."""
    x, y, z = ecef(_c(lon), _c(lat), _c(h))
    x0, y0, z0 = _ecef_const(ref_lon, ref_lat, ref_h)
    dx, dy, dz = x - x0, y - y0, z - z0
    lam, phi = math.radians(ref_lon), math.radians(ref_lat)
    sl, cl, sp, cp = math.sin(lam), math.cos(lam), math.sin(phi), math.cos(phi)
    east = -sl * dx + cl * dy
    north = -sp * cl * dx - sp * sl * dy + cp * dz
    up = cp * cl * dx + cp * sl * dy + sp * dz
    return east, north, up


# ------------------------------------------------------------------- rings
def _edges(rings, fn, init, finish=None):
    """Fold ``fn(acc, p_i, p_{i+1})`` over the consecutive point pairs of a ring; ``finish`` turns the last ``acc`` into the result."""
    r = _c(rings)
    idx = F.sequence(F.lit(1), F.size(r) - 1)
    return F.aggregate(
        F.when(F.size(r) >= 2, idx).otherwise(F.array().cast("array<int>")),
        init,
        lambda acc, i: fn(acc, F.element_at(r, i), F.element_at(r, i + 1)),
        finish,
    )


def signed_area(rings) -> Column:
    """Shoelace signed area (counter-clockwise positive) of a ring as stored.

    Coordinates are taken from the first vertex, so small rings far from the origin keep
    their digits.
    """
    o = F.try_element_at(_c(rings), F.lit(1))
    s = _edges(rings, lambda acc, a, b: acc + ((a["x"] - o["x"]) * (b["y"] - o["y"]) - (b["x"] - o["x"]) * (a["y"] - o["y"])),
               F.lit(0.0))
    return s / 2.0


def path_length(rings) -> Column:
    """Sum of planar segment lengths."""
    return _edges(rings, lambda acc, a, b: acc + F.sqrt(F.pow(b["x"] - a["x"], 2) + F.pow(b["y"] - a["y"], 2)),
                  F.lit(0.0))


def ring_bbox(rings) -> Column:
    r = _c(rings)
    return F.struct(
        F.array_min(F.transform(r, lambda p: p["x"])).alias("xmin"),
        F.array_min(F.transform(r, lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform(r, lambda p: p["x"])).alias("xmax"),
        F.array_max(F.transform(r, lambda p: p["y"])).alias("ymax"),
    )


def vertex_mean(rings) -> Column:
    """Plain mean of all stored vertices (closing point included)."""
    r = _c(rings)
    n = F.size(r)
    sx = F.aggregate(r, F.lit(0.0), lambda a, p: a + p["x"])
    sy = F.aggregate(r, F.lit(0.0), lambda a, p: a + p["y"])
    return F.struct((sx / n).alias("x"), (sy / n).alias("y"))


def point_in_ring(px, py, rings) -> Column:
    """Point inside the ring or on its boundary (planar even-odd rule).

    Crossings are counted with the half-open rule on y; a point on any edge
    (collinear and inside the edge's box) counts as inside. Null when the
    point or ring is null.
    """
    x, y = _c(px), _c(py)

    def step(acc, a, b):
        crosses = ((a["y"] > y) != (b["y"] > y)) & (
            x < (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"])
        on_edge = (((b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])) == 0) & (
            x >= F.least(a["x"], b["x"])) & (x <= F.greatest(a["x"], b["x"])) & (
            y >= F.least(a["y"], b["y"])) & (y <= F.greatest(a["y"], b["y"]))
        return F.struct(
            (acc["inside"] != crosses).alias("inside"),
            (acc["edge"] | on_edge).alias("edge"),
        )

    init = F.struct(F.lit(False).alias("inside"), F.lit(False).alias("edge"))
    res = _edges(rings, step, init, lambda acc: acc["inside"] | acc["edge"])
    return F.when(x.isNull() | y.isNull() | _c(rings).isNull(), F.lit(None).cast("boolean")).otherwise(res)


def ring_clear_of_box(rings, xmin, ymin, xmax, ymax) -> Column:
    """No edge of the ring meets the box, so all points of the box are inside the ring or all are outside.

    False when in doubt: a ring that isn't closed has no clear boxes, and an edge that can't be compared counts as meeting the box.
    """
    closed = F.try_element_at(_c(rings), F.lit(1)) == F.try_element_at(_c(rings), F.lit(-1))
    x0, y0, x1, y1 = _c(xmin), _c(ymin), _c(xmax), _c(ymax)

    def step(clear, a, b):
        beside = (F.greatest(a["x"], b["x"]) < x0) | (F.least(a["x"], b["x"]) > x1) \
            | (F.greatest(a["y"], b["y"]) < y0) | (F.least(a["y"], b["y"]) > y1)
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        # All corners of the box lie on the same side of the edge's line.
        left, right = dy * (x0 - a["x"]), dy * (x1 - a["x"])
        low, high = dx * (y0 - a["y"]), dx * (y1 - a["y"])
        one_side = (F.least(low, high) > F.greatest(left, right)) | (F.greatest(low, high) < F.least(left, right))
        known = ~F.isnan(dx * dy) & dx.isNotNull() & dy.isNotNull()
        return clear & F.coalesce(known & (beside | one_side), F.lit(False))

    return F.coalesce(closed & _edges(rings, step, F.lit(True)), F.lit(False))


def polygon_literal(coords: list[tuple[float, float]]) -> Column:
    """A constant ring column from (x, y) pairs."""
    return F.array(*[F.struct(F.lit(float(a)).alias("x"), F.lit(float(b)).alias("y")) for a, b in coords])


def bbox_intersects(bbox, minx: float, miny: float, maxx: float, maxy: float) -> Column:
    """Stored box overlaps the query box; touching edges count; null box never matches."""
    b = _c(bbox)
    return (b.isNotNull() & (b["xmin"] <= maxx) & (b["xmax"] >= minx)
            & (b["ymin"] <= maxy) & (b["ymax"] >= miny))


def validate_bbox(box) -> tuple[float, float, float, float]:
    """Check a query box ``[minx, miny, maxx, maxy]``; raise ValueError when unusable."""
    if box is None or len(box) != 4:
        raise ValueError("bbox must have exactly four numbers")
    try:
        minx, miny, maxx, maxy = (float(v) for v in box)
    except (TypeError, ValueError) as exc:
        raise ValueError("bbox values must be numbers") from exc
    if any(math.isnan(v) for v in (minx, miny, maxx, maxy)):
        raise ValueError("bbox values must be numbers")
    if maxx < minx or maxy < miny:
        raise ValueError("bbox maximum is below its minimum")
    return minx, miny, maxx, maxy


def _le_hex8(v: Column) -> Column:
    """Little-endian hex of a double's IEEE-754 bits (16 hex digits)."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), v).cast("long")
    return F.concat(*[F.lpad(F.hex(F.shiftright(bits, 8 * k).bitwiseAND(255)), 2, "0") for k in range(8)])


def point_wkb(lon, lat) -> Column:
    """21-byte little-endian ISO WKB of a point: 0x01, uint32 1, x, y as float64."""
    return F.unhex(F.concat(F.lit("0101000000"), _le_hex8(_c(lon)), _le_hex8(_c(lat))))


def _le_double(hex16: Column) -> Column:
    """IEEE-754 double from 16 hex digits in little-endian byte order."""
    be = F.concat(*[F.substring(hex16, 15 - 2 * k, 2) for k in range(8)])
    return _be_double(be)


def _be_double(hex16: Column) -> Column:
    """IEEE-754 double from 16 hex digits in big-endian order (conv to base -10 is signed)."""
    bits = F.conv(hex16, 16, -10).cast("long")
    return F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits).cast("double")


def wkb_point(wkb) -> Column:
    """struct<lon, lat> of a 21-byte ISO WKB point (either byte order); null for other geometries."""
    h = F.hex(_c(wkb))
    little = F.substring(h, 1, 2) == "01"
    gtype = F.when(little, F.substring(h, 3, 8) == "01000000").otherwise(F.substring(h, 3, 8) == "00000001")

    def coord(start: int) -> Column:
        part = F.substring(h, start, 16)
        return F.when(little, _le_double(part)).otherwise(_be_double(part))

    ok = (F.length(h) == 42) & gtype
    return F.when(ok, F.struct(coord(11).alias("lon"), coord(27).alias("lat")))


def wkt(geom_type: Column, lon: Column, lat: Column, rings: Column) -> Column:
    """Well-known text of a point, a polygon's outer ring or a line string; null without a type."""
    def num(c):
        return F.regexp_replace(c.cast("string"), r"\.0$", "")

    pts = F.concat_ws(", ", F.transform(rings, lambda p: F.concat(num(p["x"]), F.lit(" "), num(p["y"]))))
    return (F.when((geom_type == "Point") & lon.isNotNull() & lat.isNotNull(),
                   F.concat(F.lit("POINT ("), num(lon), F.lit(" "), num(lat), F.lit(")")))
            .when((geom_type == "Polygon") & rings.isNotNull(), F.concat(F.lit("POLYGON (("), pts, F.lit("))")))
            .when((geom_type == "LineString") & rings.isNotNull(), F.concat(F.lit("LINESTRING ("), pts, F.lit(")"))))


def box_predicate(name: str, bbox, minx: float, miny: float, maxx: float, maxy: float) -> Column:
    """Box-to-box spatial predicate between a stored bbox and a query box:
    intersects, disjoint, within, contains, touches (boundaries meet, interiors
    do not) and overlaps (interiors meet, neither contains the other)."""
    b = _c(bbox)
    inter = (b["xmin"] <= maxx) & (b["xmax"] >= minx) & (b["ymin"] <= maxy) & (b["ymax"] >= miny)
    interior = (b["xmin"] < maxx) & (b["xmax"] > minx) & (b["ymin"] < maxy) & (b["ymax"] > miny)
    within = (b["xmin"] >= minx) & (b["xmax"] <= maxx) & (b["ymin"] >= miny) & (b["ymax"] <= maxy)
    contains = (b["xmin"] <= minx) & (b["xmax"] >= maxx) & (b["ymin"] <= miny) & (b["ymax"] >= maxy)
    table = {"intersects": inter, "disjoint": ~inter, "within": within, "contains": contains,
             "touches": inter & ~interior, "overlaps": interior & ~within & ~contains}
    if name not in table:
        raise ValueError(f"unknown box predicate {name!r}")
    return F.when(b.isNotNull(), table[name])
