"""Per-geometry measures and transforms over ring arrays.

Everything with a closed form is a Column expression (shoelace sums, segment
lengths, rounding, reversal). Convex hull area and Douglas-Peucker, which need
sorting or recursion per ring, run as Arrow-batched pandas UDFs on numpy.
"""

from __future__ import annotations

import json
from decimal import Decimal
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from terracat.functions import geo

RING_TYPE = "array<struct<x:double,y:double>>"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_centroid(rings) -> Column:
    """struct<x, y>: area-weighted centroid of a ring (signed-area formula), with coordinates
    taken from the first vertex."""
    r = _c(rings)
    o = F.try_element_at(r, F.lit(1))
    init = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc, p, q):
        px, py, qx, qy = p["x"] - o["x"], p["y"] - o["y"], q["x"] - o["x"], q["y"] - o["y"]
        cr = px * qy - qx * py
        return F.struct((acc["a"] + cr).alias("a"), (acc["cx"] + (px + qx) * cr).alias("cx"),
                        (acc["cy"] + (py + qy) * cr).alias("cy"))

    s = geo._edges(r, step, init)
    a = s["a"] / 2.0
    return F.when(a != 0, F.struct((o["x"] + s["cx"] / (6.0 * a)).alias("x"), (o["y"] + s["cy"] / (6.0 * a)).alias("y")))


def distinct_vertex_mean(rings) -> Column:
    d = F.array_distinct(_c(rings))
    n = F.size(d)
    return F.when(n > 0, F.struct((F.aggregate(d, F.lit(0.0), lambda a, p: a + p["x"]) / n).alias("x"),
                                  (F.aggregate(d, F.lit(0.0), lambda a, p: a + p["y"]) / n).alias("y")))


def line_centroid(rings) -> Column:
    """Length-weighted mean of segment midpoints; null for zero length."""
    init = F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, p, q):
        seg = F.sqrt(F.pow(q["x"] - p["x"], 2) + F.pow(q["y"] - p["y"], 2))
        return F.struct((acc["l"] + seg).alias("l"), (acc["mx"] + seg * (p["x"] + q["x"]) / 2).alias("mx"),
                        (acc["my"] + seg * (p["y"] + q["y"]) / 2).alias("my"))

    s = geo._edges(_c(rings), step, init)
    return F.when(s["l"] > 0, F.struct((s["mx"] / s["l"]).alias("x"), (s["my"] / s["l"]).alias("y")))


def _hull_area(xs: np.ndarray, ys: np.ndarray) -> float:
    pts = sorted(set(zip(xs.tolist(), ys.tolist())))
    if len(pts) < 3:
        return 0.0

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    s = 0.0
    for i in range(len(hull)):
        x1, y1 = hull[i]
        x2, y2 = hull[(i + 1) % len(hull)]
        s += x1 * y2 - x2 * y1
    return abs(s) / 2.0


def _hull_area_batch(xs: pd.Series, ys: pd.Series) -> pd.Series:
    return pd.Series([None if x is None else _hull_area(np.asarray(x, float), np.asarray(y, float))
                      for x, y in zip(xs, ys)], dtype="float64")


def convex_hull_area(rings) -> Column:
    """Area of the convex hull of a ring's vertices (monotone chain, pandas UDF)."""
    udf = F.pandas_udf(_hull_area_batch, "double")
    r = _c(rings)
    return udf(F.transform(r, lambda p: p["x"]), F.transform(r, lambda p: p["y"]))


def _dp_keep(xs: np.ndarray, ys: np.ndarray, tol: float) -> np.ndarray:
    """Douglas-Peucker: indices kept (iterative, distance to the segment, ties to the lowest index)."""
    n = len(xs)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        px, py = xs[i + 1:j], ys[i + 1:j]
        ax, ay, bx, by = xs[i], ys[i], xs[j], ys[j]
        dx, dy = bx - ax, by - ay
        seg2 = dx * dx + dy * dy
        if seg2 == 0:
            d = np.hypot(px - ax, py - ay)
        else:
            t = np.clip(((px - ax) * dx + (py - ay) * dy) / seg2, 0.0, 1.0)
            d = np.hypot(px - (ax + t * dx), py - (ay + t * dy))
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return keep


def _dp_batch(tol: float):
    def run(rings: pd.Series) -> pd.Series:
        out = []
        for r in rings:
            if r is None:
                out.append(None)
                continue
            xs = np.array([p["x"] for p in r], dtype=float)
            ys = np.array([p["y"] for p in r], dtype=float)
            k = _dp_keep(xs, ys, tol)
            out.append([{"x": float(x), "y": float(y)} for x, y in zip(xs[k], ys[k])])
        return pd.Series(out)
    return run


def douglas_peucker(rings, tolerance: float) -> Column:
    udf = F.pandas_udf(_dp_batch(tolerance), RING_TYPE)
    return udf(_c(rings))


def snap_to_grid(rings, size: float) -> Column:
    """Vertices rounded half away from zero to a grid, consecutive repeats removed."""
    snapped = F.transform(_c(rings), lambda p: F.struct((F.round(p["x"] / size) * size).alias("x"),
                                                        (F.round(p["y"] / size) * size).alias("y")))
    return F.filter(snapped, lambda p, i: (i == 0) | (p != F.element_at(snapped, i)))


def counter_clockwise(rings) -> Column:
    """struct<rings, reversed>: ring reversed when its signed area is negative."""
    r = _c(rings)
    rev = geo.signed_area(r) < 0
    return F.struct(F.when(rev, F.reverse(r)).otherwise(r).alias("rings"), rev.alias("reversed"))


def _canonical(v):
    if isinstance(v, dict):
        return {k: _canonical(v[k]) for k in sorted(v)}
    if isinstance(v, list):
        return [_canonical(x) for x in v]
    if isinstance(v, Decimal):
        if v.adjusted() > 300:
            return str(v.normalize())
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def _no_number(name: str):
    raise ValueError(f"{name} is no JSON value")


def _canonical_json_batch(docs: pd.Series) -> pd.Series:
    out = []
    for d in docs:
        try:
            v = json.loads(d, parse_float=Decimal, parse_constant=_no_number) if isinstance(d, str) else None
        except ValueError:
            v = None
        out.append(None if v is None and d is None or v is None else
                   json.dumps(_canonical(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False))
    return pd.Series(out, dtype=object)


def canonical_json(doc) -> Column:
    """Key-order-independent text of a JSON document (keys sorted at every level,
    integral numbers written as integers); null when null or unparsable."""
    udf = F.pandas_udf(_canonical_json_batch, "string")
    return udf(_c(doc))


def uuid5(namespace: str, name: Column) -> Column:
    """RFC 4122 version-5 UUID text of ``name`` (UTF-8) in ``namespace``."""
    ns_hex = namespace.replace("-", "").lower()
    h = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def geojson_ring_bytes(rings) -> Column:
    """UTF-8 size of a ring written as GeoJSON coordinates ([[x,y],...])."""
    return F.octet_length(F.to_json(F.transform(_c(rings), lambda p: F.array(p["x"], p["y"]))))


def fit_to_budget(rings, budget: int, ladder: list[float], snapped: list | None = None) -> Column:
    """struct<rings, tolerance, mode>: the ring snapped with the first grid size of
    ``ladder`` whose GeoJSON coordinates fit in ``budget`` bytes ('original' when the
    ring already fits, 'simplified' when a grid size does, else 'bbox' with the
    ring's closed bounding box). ``snapped`` may pass precomputed (ring, bytes)
    columns for the ladder steps."""
    from terracat.functions import geo
    r = _c(rings)
    steps = snapped or [(snap_to_grid(r, t), None) for t in ladder]
    out = F.when(geojson_ring_bytes(r) <= budget,
                 F.struct(r.alias("rings"), F.lit(None).cast("double").alias("tolerance"), F.lit("original").alias("mode")))
    for tol, (s, n) in zip(ladder, steps):
        size = n if n is not None else geojson_ring_bytes(s)
        out = out.when(size <= budget,
                       F.struct(s.alias("rings"), F.lit(float(tol)).alias("tolerance"), F.lit("simplified").alias("mode")))
    b = geo.ring_bbox(r)
    box = F.array(*[F.struct(x.alias("x"), y.alias("y")) for x, y in [
        (b["xmin"], b["ymin"]), (b["xmax"], b["ymin"]), (b["xmax"], b["ymax"]), (b["xmin"], b["ymax"]), (b["xmin"], b["ymin"])]])
    return out.otherwise(F.struct(box.alias("rings"), F.lit(None).cast("double").alias("tolerance"), F.lit("bbox").alias("mode")))
