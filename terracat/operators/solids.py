"""Measures of solids that are given by their surfaces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MEASURES = T.StructType([T.StructField("surface_area", T.DoubleType()), T.StructField("volume", T.DoubleType())])


def _starts(numbers: np.ndarray) -> np.ndarray:
    """Where each run of equal ``numbers`` begins."""
    return np.flatnonzero(np.diff(numbers, prepend=-1))


def measure_all(vertices: np.ndarray, corners: np.ndarray, surfaces: np.ndarray, solids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Area and enclosed volume of many solids at once, as arrays with one entry per solid.

    ``corners`` are positions in ``vertices``, ring after ring; ``surfaces`` and ``solids`` number the
    surface and the solid of each corner, rising from 0 without gaps. The volume is NaN unless each
    edge of the solid is passed exactly once in both directions."""
    first = _starts(surfaces)
    following = np.roll(corners, -1)
    following[np.append(first[1:], len(corners)) - 1] = corners[first]
    # Near the origin, so that products keep their digits.
    origin = vertices[corners[_starts(solids)]][solids]
    start = (vertices[corners[first]] - origin[first])[surfaces]
    a, b = (vertices[at] - origin - start for at in (corners, following))
    normals = np.stack([np.bincount(surfaces, a[:, i] * b[:, j] - a[:, j] * b[:, i]) for i, j in ((1, 2), (2, 0), (0, 1))], axis=1)
    area = np.bincount(solids[first], np.sqrt(np.vecdot(normals, normals)) / 2)
    volume = np.bincount(solids[first], np.vecdot(start[first], normals) / 6)

    # Sorted by vertex, the edges of each solid lie side by side; they pair up if they are the same backwards.
    size = (len(vertices), len(vertices))
    edges, backwards = (np.sort(np.ravel_multi_index(ends, size)) for ends in ((corners, following), (following, corners)))
    unpaired = (edges != backwards) | (np.diff(edges, prepend=-1) == 0)
    return area, np.where(np.bincount(solids, unpaired) > 0, np.nan, np.abs(volume))


def measure(vertices: np.ndarray, surfaces: list[np.ndarray]) -> tuple[float, float | None]:
    """Area of all ``surfaces`` (positions in ``vertices``, each a ring that isn't closed) and the
    volume that they enclose; None if they aren't closed, that is unless each edge is passed exactly
    once in both directions."""
    corners = np.concatenate(surfaces)
    numbers = np.repeat(np.arange(len(surfaces)), [len(s) for s in surfaces])
    area, volume = measure_all(vertices, corners, numbers, np.zeros_like(corners))
    return float(area[0]), None if np.isnan(volume[0]) else float(volume[0])


def solid_measures(vertices: Column, surfaces: Column) -> Column:
    """struct<surface_area, volume> of a solid with ``vertices`` (array of x, y, z in one unit) and
    ``surfaces`` (arrays of vertex positions from 0). Both are null without vertices or surfaces, or
    if a surface has under three corners or names a missing vertex; an open solid has no volume."""

    @F.arrow_udf(_MEASURES)
    def measured(points: pa.Array, rings: pa.Array) -> pa.Array:
        flat, parts = pc.list_flatten(points), pc.list_flatten(rings)
        surface = pc.list_parent_indices(parts).to_numpy()
        solid_of = pc.list_parent_indices(rings).to_numpy()
        position = pc.fill_null(pc.list_flatten(parts), -1).to_numpy()
        count = pc.fill_null(pc.list_value_length(points), 0).to_numpy()
        solid = solid_of[surface]

        whole = np.bincount(solid_of, minlength=len(points)) > 0
        whole[solid_of[pc.fill_null(pc.list_value_length(parts), 0).to_numpy() < 3]] = False
        whole[solid[(position < 0) | (position >= count[solid])]] = False
        area, volume = np.full((2, len(points)), np.nan)
        if whole.any():
            used = whole[solid]
            corners = position[used] + (np.cumsum(count) - count)[solid[used]]
            # Numbered anew without gaps.
            surface, solid = (np.unique(n[used], return_inverse=True)[1] for n in (surface, solid))
            places = np.stack([pc.list_element(flat, i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            area[whole], volume[whole] = measure_all(places, corners, surface, solid)
        return pa.StructArray.from_arrays([pa.array(v, from_pandas=True) for v in (area, volume)], _MEASURES.names)

    return measured(vertices, surfaces)
