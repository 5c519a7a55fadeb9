"""Exports, search documents, access stamps, solids and overviews on made-up rows."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from terracat.functions import wkb
from terracat.operators.solids import measure, solid_measures


def files_of(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_wkb_round_trip_and_byte_order(spark):
    shapes = [("Point", [(1.5, -2.0)]), ("LineString", [(0.0, 0.0), (3.0, 4.0)]), ("Polygon", [(0.0, 0.0), (2.0, 0.0), (2.0, 1.0), (0.0, 0.0)]),
              ("LineString", []), ("Point", None), (None, [(1.0, 1.0)]), ("MultiPoint", [(1.0, 1.0)])]
    rows = spark.createDataFrame(shapes, "kind string, points array<struct<x double, y double>>")
    got = [tuple(r.s) for r in rows.select(wkb.wkb_summary(wkb.to_wkb(F.col("kind"), F.col("points"))).alias("s")).collect()]
    none = (None, 0, None, None, None, None)
    assert got == [("Point", 1, 1.5, -2.0, 1.5, -2.0), ("LineString", 2, 0.0, 0.0, 3.0, 4.0), ("Polygon", 4, 0.0, 0.0, 2.0, 1.0),
                   ("LineString", 0, None, None, None, None), none, none, none]
    big = spark.createDataFrame([(bytes.fromhex("00000000013ff0000000000000c000000000000000"),)], "g binary")
    assert tuple(big.select(wkb.wkb_summary(F.col("g")).alias("s")).first().s) == ("Point", 1, 1.0, -2.0, 1.0, -2.0)


BOX = np.array([[x, y, z] for x in (0, 1) for y in (0, 1) for z in (0, 5)], dtype=float)
FACES = [np.array(f) for f in ([0, 2, 6, 4], [1, 5, 7, 3], [0, 4, 5, 1], [2, 3, 7, 6], [0, 1, 3, 2], [4, 6, 7, 5])]


@pytest.mark.parametrize("shift", [0.0, 6e6])
def test_measures_of_a_box(shift):
    assert measure(BOX + shift, FACES) == pytest.approx((22.0, 5.0), abs=1e-6)
    assert measure(BOX + shift, [f[::-1] for f in FACES]) == pytest.approx((22.0, 5.0), abs=1e-6)
    assert measure(BOX, FACES[:-1])[1] is None and measure(BOX, FACES[:-1] + [FACES[-1][::-1]])[1] is None


def test_measures_of_a_prism():
    corners = np.array([[0, 0, 0], [3, 0, 0], [0, 4, 0], [0, 0, 2], [3, 0, 2], [0, 4, 2]], dtype=float)
    sides = [np.array(f) for f in ([0, 2, 1], [3, 4, 5], [0, 1, 4, 3], [1, 2, 5, 4], [2, 0, 3, 5])]
    assert measure(corners, sides) == pytest.approx((2 * 6 + 2 * (3 + 4 + 5), 12.0))


def test_solids_of_one_batch_are_measured_apart(spark):
    box, faces = BOX.tolist(), [f.tolist() for f in FACES]
    rows = {"box": (box, faces), "again": (box, faces), "turned": ((BOX * [1, 1, -2]).tolist(), faces), "open": (box, faces[1:]),
            "twice": (box, faces + faces[:1]), "spare null vertex": (box + [None], faces), "null vertex": (box[:7] + [None], faces),
            "null coordinate": (box[:7] + [[1.0, None, 5.0]], faces), "beyond": (box[:7], faces), "negative": (box, faces + [[0, -1, 2]]),
            "null corner": (box, faces + [[0, None, 2]]), "two corners": (box, faces + [[0, 1]]), "null surface": (box, faces + [None]),
            "empty surface": (box, [[]] + faces), "no surfaces": (box, []), "no vertices": ([], faces), "null surfaces": (box, None),
            "null vertices": (None, faces), "last": (box, faces)}
    solids = spark.createDataFrame([(k, *v) for k, v in rows.items()], "name string, v array<array<double>>, s array<array<int>>").coalesce(1)
    got = {r.name: tuple(r.m) for r in solids.select("name", solid_measures(F.col("v"), F.col("s")).alias("m")).collect()}
    want = {"box": (22.0, 5.0), "again": (22.0, 5.0), "turned": (42.0, 10.0), "open": (21.0, None), "twice": (23.0, None),
            "spare null vertex": (22.0, 5.0), "last": (22.0, 5.0)}
    assert got == {k: want.get(k, (None, None)) for k in rows}
    nothing = solids.filter("name is null").select(solid_measures(F.col("v"), F.col("s")).alias("m"))
    assert nothing.count() == 0 and nothing.collect() == []
