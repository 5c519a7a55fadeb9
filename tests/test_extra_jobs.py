"""WKB decoding, WKT text, CSV export round trip and the properties overflow split."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.plans import extra_jobs


def test_wkb_points_decode_bit_for_bit(spark):
    pts = [(12.5, 41.9), (-0.0, 1e-300), (-179.99999999999997, 85.05112877980659), (2.35, 48.85)]
    le = [struct.pack("<BIdd", 1, 1, x, y) for x, y in pts]
    be = [struct.pack(">BIdd", 0, 1, x, y) for x, y in pts]
    line = struct.pack("<BII", 1, 2, 0)  # a line string is not a point
    df = spark.createDataFrame([(b,) for b in le + be + [line, None]], "g binary")
    got = [r[0] for r in df.select(geo.wkb_point(F.col("g"))).collect()]
    for (x, y), r in zip(pts + pts, got[:8]):
        assert struct.pack("<dd", r.lon, r.lat) == struct.pack("<dd", x, y)
    assert got[8] is None and got[9] is None


def test_wkt_text(spark):
    df = spark.createDataFrame([("Point", 1.5, 2.0, None), ("LineString", None, None, [{"x": 0.0, "y": 1.0}, {"x": 2.5, "y": 3.0}]),
                                (None, 1.0, 1.0, None)], "t string, lon double, lat double, r array<struct<x:double,y:double>>")
    got = [r[0] for r in df.select(geo.wkt(F.col("t"), F.col("lon"), F.col("lat"), F.col("r"))).collect()]
    assert got == ["POINT (1.5 2)", "LINESTRING (0 1, 2.5 3)", None]


def test_csv_export_round_trip(spark, sf_dir):
    from terracat.functions import jsonprops as J
    from terracat.sources.tables import live, read_table
    back = {r.feature_uid: r for r in extra_jobs.feature_export_csv(spark, sf_dir).collect()}
    f = live(read_table(spark, sf_dir, "features")).filter(F.col("catalog_id") == "city-parcels")
    v = J.parse("properties")
    want = {r.feature_uid: r for r in f.select("feature_uid", J.text_value(v, "name").alias("name"), "geom_type").collect()}
    assert set(back) == set(want)
    for k, r in want.items():
        assert (back[k].name or "") == (r.name or "")
        assert (back[k].geometry_wkt is None) == (r.geom_type is None)


def test_properties_overflow_split(spark):
    # Made-up property documents for the test.
    docs = [("f1", '{"name": "a", "id": 3, "src_1": "x", "zz": {"k": 1}}'), ("f2", None), ("f3", "{bad")]
    df = spark.createDataFrame(docs, "feature_uid string, properties string")
    members = F.transform_values(F.from_json("properties", "map<string,variant>"), lambda k, x: F.to_json(x))
    known = F.map_filter(members, lambda k, x: k.isin(*extra_jobs.KNOWN_PROPERTIES))
    extras = F.map_filter(members, lambda k, x: ~k.isin(*extra_jobs.KNOWN_PROPERTIES) & ~k.isin(*extra_jobs.RESERVED_MEMBERS))
    rows = {r.feature_uid: r for r in df.select("feature_uid", known.alias("k"), extras.alias("e")).collect()}
    assert rows["f1"].k == {"name": '"a"'} and rows["f1"].e == {"src_1": '"x"', "zz": '{"k":1}'}
    assert rows["f2"].k is None and rows["f3"].k is None


def test_fit_to_budget_modes(spark):
    from terracat.operators import geometry as G
    small = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]
    fine = [{"x": 10.123456789 + i * 1e-7, "y": 45.987654321} for i in range(12)]
    big = [{"x": float(i), "y": float(i % 7)} for i in range(400)]
    df = spark.createDataFrame([(1, small), (2, fine), (3, big)], "i int, r array<struct<x:double,y:double>>")
    rows = {r.i: r.f for r in df.select("i", G.fit_to_budget(F.col("r"), 120, [1e-6, 1e-5, 1e-4]).alias("f")).collect()}
    assert rows[1].mode == "original" and rows[1].tolerance is None
    assert rows[2].mode == "simplified" and len(rows[2].rings) < len(fine)
    assert rows[3].mode == "bbox" and [(p.x, p.y) for p in rows[3].rings] == [(0.0, 0.0), (399.0, 0.0), (399.0, 6.0), (0.0, 6.0), (0.0, 0.0)]
