"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J
from terracat.functions.text import scrub_pii
from terracat.operators import filters as FL


def test_json_members_distinguish_absent_null_and_types(spark):
    docs = ['{"a": "x", "n": 5, "z": null, "s": "5"}', '{"a": ', None, '{"n": 2.5, "a": 3}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, p string")
    v = J.parse("p")
    rows = {r.i: r for r in df.select("i", J.has_key(v, "z").alias("hz"), J.is_json_null(v, "z").alias("nz"),
                                      J.string_value(v, "a").alias("sa"), J.number_value(v, "n").alias("nn"),
                                      J.number_value(v, "s").alias("ns"), J.text_value(v, "a").alias("ta")).collect()}
    assert rows[0].hz and rows[0].nz and rows[0].sa == "x" and rows[0].nn == 5.0 and rows[0].ns is None
    assert not rows[1].hz and rows[1].sa is None            # unparsable document reads as null
    assert not rows[2].hz and rows[2].ta is None            # null document
    assert rows[3].sa is None and rows[3].ta == "3" and rows[3].nn == 2.5


def test_numeric_text_only_plain_decimals(spark):
    vals = ["1e3", "", "-2.5", "abc", "12.", ".5", " 7", "3,5", "NaN", "10"]
    df = spark.createDataFrame([(f'{{"h": "{v}"}}',) for v in vals], "p string")
    got = [r[0] for r in df.select(J.numeric_text(J.parse("p"), "h")).collect()]
    assert got == [None, None, -2.5, None, None, None, None, None, None, 10.0]


@pytest.mark.parametrize("pattern,casei,text,expected", [
    ("old%", False, "old mill", True), ("old%", False, "Old mill", False),
    ("%m.hle%", True, "Die MÜHLE", True), ("%m.hle%", True, "mhle", False),
    ("a_b", False, "a_b", True), ("a_b", False, "axb", False),
    ("100\\%", False, "100%", True), ("100\\%", False, "1000", False),
    ("a\\.b", False, "a.b", True), ("a\\.b", False, "axb", False),
])
def test_cql_like(spark, pattern, casei, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(FL.cql_like(F.col("s"), pattern, casei)).first()[0] is expected


def test_undefined_temporal_predicates_raise():
    for name in ("meets", "metby", "ends", "endedby"):
        with pytest.raises(ValueError):
            FL.temporal_predicate(name, F.col("t"), 1, 2)


@pytest.mark.parametrize("box", [[1, 2, 3], [3, 0, 1, 1], [0, 3, 1, 1], ["a", 0, 1, 1], None])
def test_bad_query_boxes_raise(box):
    with pytest.raises(ValueError):
        geo.validate_bbox(box)


def test_point_in_ring_inside_boundary_outside(spark):
    square = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    pts = [(0.5, 0.5, True), (1.0, 0.5, True), (0.0, 0.0, True), (1.5, 0.5, False), (0.5, 1.0000001, False)]
    df = spark.createDataFrame([(x, y) for x, y, _ in pts] + [(None, 0.5)], "x double, y double")
    got = [r[0] for r in df.select(geo.point_in_ring(F.col("x"), F.col("y"), geo.polygon_literal(square))).collect()]
    assert got == [e for _, _, e in pts] + [None]


def test_geohash_known_cells(spark):
    df = spark.createDataFrame([(-5.6, 42.6), (10.40744, 57.64911), (180.0, 90.0), (-180.0, -90.0)], "lon double, lat double")
    got = [r[0] for r in df.select(geo.geohash(F.col("lon"), F.col("lat"), 5)).collect()]
    assert got[0] == "ezs42"
    assert got[1] == "u4pru"
    assert got[2] == "zzzzz" and got[3] == "00000"


def test_tiles_clamp_and_swap(spark):
    df = spark.createDataFrame([(200.0, 89.0), (-180.0, -90.0)], "lon double, lat double")
    got = df.select(geo.tile_x(F.col("lon"), 2), geo.tile_y(F.col("lat"), 2)).collect()
    assert tuple(got[0]) == (3, 0) and tuple(got[1]) == (0, 3)


def test_web_mercator_round_trip(spark):
    df = spark.createDataFrame([(11.3, 46.5), (-179.9, 89.0), (0.0, 0.0)], "lon double, lat double")
    x, y = geo.web_mercator(F.col("lon"), F.col("lat"))
    lon, lat = geo.web_mercator_inverse(x, y)
    for r in df.select("lon", "lat", lon, lat).collect():
        assert abs(r[2] - r[0]) < 1e-9
        assert abs(r[3] - min(r[1], geo.MAX_MERCATOR_LAT)) < 1e-9


def test_haversine_quarter_meridian(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    d = df.select(geo.haversine_m("a", "b", "c", "d")).first()[0]
    assert math.isclose(d, math.pi / 2 * geo.EARTH_RADIUS_M, rel_tol=1e-12)


def test_point_wkb_bytes(spark):
    import struct
    df = spark.createDataFrame([(12.5, 41.9), (-0.0, 1e-300)], "lon double, lat double")
    for r in df.select("lon", "lat", geo.point_wkb(F.col("lon"), F.col("lat"))).collect():
        assert bytes(r[2]) == struct.pack("<BIdd", 1, 1, r[0], r[1])


def test_scrub_pii(spark):
    # Made-up contact data and card number for the test.
    text = "mail jane.doe+x@example.org or 4111 1111-1111 1111; id 12345678"
    df = spark.createDataFrame([(text,), (None,)], "t string")
    got = [r[0] for r in df.select(scrub_pii(F.col("t"))).collect()]
    assert got == ["mail [redacted] or [redacted]; id 12345678", ""]
