"""Well-known binary of points, lines and polygons, written and read in Arrow batches."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT, LINE, POLYGON = 1, 2, 3
_NAMES = {POINT: "Point", LINE: "LineString", POLYGON: "Polygon"}
_HEADS = {POINT: "", LINE: "I", POLYGON: "II"}
_EXTENT = ("xmin", "ymin", "xmax", "ymax")
_SUMMARY = T.StructType([T.StructField("geometry_type", T.StringType()), T.StructField("vertex_count", T.IntegerType()),
                         *[T.StructField(c, T.DoubleType()) for c in _EXTENT]])


def _encoded(name: str | None, xs: np.ndarray | None, ys: np.ndarray | None) -> bytes | None:
    kind = next((k for k, n in _NAMES.items() if n == name), None)
    if kind is None or xs is None:
        return None
    counts = {POINT: (), LINE: (len(xs),), POLYGON: (1, len(xs))}[kind]
    return struct.pack("<BI" + _HEADS[kind], 1, kind, *counts) + np.column_stack([xs, ys]).astype("<f8").tobytes()


def to_wkb(geometry_type: Column, points: Column) -> Column:
    """Little-endian WKB of ``points`` (array of x, y): a Point's only one, a LineString's path or
    the one ring of a Polygon. Null without points or for another type."""

    @F.pandas_udf(T.BinaryType())
    def encode(kinds: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([_encoded(*geometry) for geometry in zip(kinds, xs, ys, strict=True)], dtype="object")

    return encode(geometry_type, F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"]))


def _summary(data: bytes | None) -> tuple:
    if data is None:
        return None, 0, None, None, None, None
    order = "<" if data[0] else ">"
    kind = struct.unpack_from(order + "I", data, 1)[0]
    if kind not in _NAMES:
        raise ValueError(f"unsupported geometry type {kind}")
    at, rings, parts = 5, 1, []
    if kind == POLYGON:
        rings, at = struct.unpack_from(order + "I", data, at)[0], at + 4
    for _ in range(rings):
        count = 1
        if kind != POINT:
            count, at = struct.unpack_from(order + "I", data, at)[0], at + 4
        parts.append(np.frombuffer(data, dtype=order + "f8", count=2 * count, offset=at).reshape(-1, 2))
        at += 16 * count
    points = np.concatenate(parts) if parts else np.empty((0, 2))
    extent = (*points.min(axis=0), *points.max(axis=0)) if len(points) else (None,) * 4
    return _NAMES[kind], len(points), *extent


@F.pandas_udf(_SUMMARY)
def _summaries(data: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_summary(d) for d in data], columns=_SUMMARY.names)


def wkb_summary(wkb: Column) -> Column:
    """struct<geometry_type, vertex_count, xmin, ymin, xmax, ymax> of a geometry in either byte
    order; a null one has no type, no extent and 0 vertices."""
    return _summaries(wkb)
