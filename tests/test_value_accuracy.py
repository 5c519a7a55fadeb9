"""Values that must keep all their digits and characters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.operators import filters, geometry
from terracat.operators.graph import transitive_closure
from terracat.plans import extra_jobs
from terracat.sources.tables import live, read_table


def test_small_ring_far_from_the_origin(spark):
    x, y, d = 151.2, -33.8, 1e-4
    ring = [(x, y), (x + d, y), (x + d, y + d), (x, y + d), (x, y)]
    df = spark.createDataFrame([(ring,), ([],)], "rings array<struct<x:double,y:double>>")
    got = df.select(geo.signed_area("rings").alias("a"), geometry.area_centroid("rings").alias("c")).collect()
    assert got[0].a == pytest.approx(d * d, rel=1e-9)
    assert (got[0].c.x, got[0].c.y) == (pytest.approx(x + d / 2, abs=1e-12), pytest.approx(y + d / 2, abs=1e-12))
    assert got[1].c is None


def test_closure_follows_a_chain_to_its_end(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(12, 0)], "parent int, child int")
    assert transitive_closure(edges).count() == 13 * 13


def test_csv_export_keeps_blanks(spark, sf_dir):
    out = extra_jobs.feature_export_csv(spark, sf_dir)
    rows = live(read_table(spark, sf_dir, "features")).filter("catalog_id = 'city-parcels'")
    want = rows.select("feature_uid", F.try_variant_get(F.try_parse_json("properties"), "$.landuse", "string").alias("want"))
    blanks = out.join(want, "feature_uid").filter("want <> trim(want)")
    assert blanks.count() > 0 and blanks.filter("not (landuse <=> want)").count() == 0


def test_equal_numbers_have_equal_canonical_text(spark):
    df = spark.createDataFrame([('{"a": 1e20}',), ('{"a": 100000000000000000000}',), ('{"a": NaN}',), ('{"a": 0.5}',)], "d string")
    got = [r.c for r in df.select(geometry.canonical_json("d").alias("c")).collect()]
    assert got == ['{"a":100000000000000000000}'] * 2 + [None, '{"a":0.5}']


def test_datetime_interval_may_be_open(spark):
    rows = [(1, "2024-01-05", None, None), (2, None, "2024-01-01", "2024-01-03"), (3, None, None, None), (4, None, "2024-01-07", None)]
    df = spark.createDataFrame(rows, "id int, d string, s string, e string")

    def ids(low, high):
        return {r.id for r in df.filter(filters.datetime_in_interval(F.col("d"), F.col("s"), F.col("e"), low, high)).collect()}

    assert ids("2024-01-04", None) == {1, 4} and ids(None, "2024-01-04") == {2}
    assert ids("2024-01-02", "2024-01-05") == {1, 2} and ids(None, None) == {1, 2, 4}
