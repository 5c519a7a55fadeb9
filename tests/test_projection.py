"""Projection helpers, shorthand filters, box predicates and schema evolution."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.operators import projection as PJ


@pytest.fixture
def people(spark):
    return spark.createDataFrame([("a", " x ", 3, dt.date(2024, 1, 5)), ("a", "Y", None, None), ("b", None, 7, dt.date(2024, 3, 1))],
                                 "k string, s string, n int, d date")


def test_select_spec_transforms_and_aggregates(people):
    rows = PJ.select_spec(people, [PJ.FieldSelection("s", "t", "trim"), PJ.FieldSelection("d", "m", "to_char", ("yyyy-MM",))]).collect()
    assert [(r.t, r.m) for r in rows] == [("x", "2024-01"), ("Y", None), (None, "2024-03")]
    agg = PJ.select_spec(people, [PJ.FieldSelection("k"), PJ.FieldSelection("n", "total", aggregation="sum"),
                                  PJ.FieldSelection("*", "rows", aggregation="count")], group_by=["k"])
    assert sorted(tuple(r) for r in agg.collect()) == [("a", 3, 2), ("b", 7, 1)]


@pytest.mark.parametrize("sel", [PJ.FieldSelection("nope"), PJ.FieldSelection("s", transformation="exec"),
                                 PJ.FieldSelection("n", aggregation="median")])
def test_select_spec_rejects_unknown_names(people, sel):
    with pytest.raises(ValueError):
        PJ.select_spec(people, [sel])


def test_property_lists():
    cols = ["id", "name", "props.a", "props.b", "geom"]
    assert PJ.resolve_property_list(cols, None, ["geom"]) == ["id", "name", "props.a", "props.b"]
    assert PJ.resolve_property_list(cols, ["name", "props.*", "name", "geometry"], ["geom"]) == ["name", "props.a", "props.b", "geom"]
    with pytest.raises(ValueError):
        PJ.resolve_property_list(cols, ["missing"], ["geom"])


def test_public_id_validity_and_localized_merge(spark):
    df = spark.createDataFrame([("e1", "u1", {"en": "A", "de": "B"}, {"de": "C", "fr": "D"}), (None, "u2", None, {"en": "E"})],
                               "external_id string, feature_uid string, old map<string,string>, new map<string,string>")
    rows = df.select(PJ.public_id().alias("id"), PJ.merge_localized(F.col("old"), F.col("new")).alias("m")).collect()
    assert rows[0].id == "e1" and rows[1].id == "u2"
    assert rows[0].m == {"en": "A", "de": "C", "fr": "D"} and rows[1].m == {"en": "E"}
    v = spark.createDataFrame([(dt.datetime(2024, 1, 1), None)], "valid_from timestamp, valid_to timestamp")
    b = v.select(PJ.validity_bounds().alias("b")).first().b
    assert b.start_datetime == dt.datetime(2024, 1, 1) and b.end_datetime is None


def test_equality_filter_guards_unknown_names(people):
    assert people.filter(PJ.equality_filter(people, {"k": "a", "n": 3})).count() == 1
    with pytest.raises(ValueError):
        PJ.equality_filter(people, {"zz": 1})


def test_box_predicates(spark):
    boxes = [(0.0, 0.0, 1.0, 1.0), (1.0, 0.0, 2.0, 1.0), (0.5, 0.5, 3.0, 3.0), (0.2, 0.2, 0.8, 0.8), (-1.0, -1.0, 5.0, 5.0), (7.0, 7.0, 8.0, 8.0)]
    df = spark.createDataFrame([({"xmin": a, "ymin": b, "xmax": c, "ymax": d},) for a, b, c, d in boxes],
                               "bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>")
    q = (0.0, 0.0, 1.0, 1.0)
    names = ["intersects", "disjoint", "within", "contains", "touches", "overlaps"]
    got = [tuple(r) for r in df.select(*[geo.box_predicate(n, "bbox", *q) for n in names]).collect()]
    assert got == [(True, False, True, True, False, False), (True, False, False, False, True, False),
                   (True, False, False, False, False, True), (True, False, True, False, False, False),
                   (True, False, False, True, False, False), (False, True, False, False, False, False)]


def test_schema_evolution_and_reconcile(people):
    out = PJ.evolve_schema(people, [("add", "z", "string"), ("rename", "s", "label"), ("drop", "d"), ("promote", "n", "bigint")])
    assert out.dtypes == [("k", "string"), ("label", "string"), ("n", "bigint"), ("z", "string")]
    with pytest.raises(ValueError):
        PJ.evolve_schema(people, [("promote", "s", "int")])
    assert PJ.reconcile_declared(people, ["k", "missing", "n"]) == (["k", "n"], ["missing"])
