"""Region and item jobs against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from terracat.plans import item_jobs, region_jobs
from terracat.sources.tables import read_table
from tests.support import norm


@pytest.fixture(scope="module")
def regions(spark, sf_dir):
    return [r for r in read_table(spark, sf_dir, "regions").collect() if r.deleted_at is None]


@pytest.fixture(scope="module")
def live_items(spark, sf_dir):
    rows = read_table(spark, sf_dir, "features").collect()
    return [r for r in rows if r.deleted_at is None and r.lifecycle_status is None]


def _object(text):
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        return {}
    return doc if isinstance(doc, dict) else {}


def test_alias_conflicts(spark, sf_dir, regions):
    claims, owners = {}, defaultdict(set)
    for m in (r for r in regions if r.region_prop is not None):
        names = [m.region_prop, *[a for a in m.aliases or [] if a is not None]]
        if any(set(n) & set(".^$*+?{}[]\\|()") for n in names):
            continue
        for i, n in enumerate(names):
            claims.setdefault((m.region_row_id, n.casefold()), (n, "alias" if i else "primary", m.region_prop))
            owners[n.casefold()].add(m.region_row_id)
    want = {(*k, *v, len(owners[k[1]]) > 1) for k, v in claims.items()}
    out = tempfile.mkdtemp(prefix="terracat-alias-") + "/o"
    got = [tuple(r) for r in region_jobs.alias_conflicts(spark, sf_dir, out).collect()]
    assert len(got) == len(want) and set(got) == want
    assert all(re.search(region_jobs.PATTERN_CHARACTERS, r.claim) for r in spark.read.parquet(f"{out}/refused").collect())


def test_positional_index(spark, sf_dir, regions):
    at = defaultdict(dict)
    for r in sorted((r for r in regions if r.region_prop is None and r.code is not None), key=lambda r: r.region_row_id):
        text = (r.unit_no or "").strip()
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) and Decimal(text) >= 0 and Decimal(text) % 1 == 0:
            at[r.collection_id][int(Decimal(text))] = r.code
    want = sorted((c, i, codes.get(i, "")) for c, codes in at.items() for i in range(max(codes) + 1))
    assert sorted(tuple(r) for r in region_jobs.positional_index(spark, sf_dir).collect()) == want


def test_region_mapping_publish(spark, sf_dir, regions):
    units = [r for r in regions if r.region_prop is None]
    got = {r.mapping_id: r for r in region_jobs.region_mapping_publish(spark, sf_dir).collect()}
    mappings = [r for r in regions if r.region_prop is not None]
    assert set(got) == {m.region_row_id for m in mappings}
    for m in mappings:
        aliases = {}
        for a in m.aliases or []:
            if a is not None and a.casefold() != m.region_prop.casefold():
                aliases.setdefault(a.casefold(), a)
        known = m.region_column in region_jobs.REGION_COLUMNS
        layer = [u for u in units if u.collection_id == m.collection_id] if known else []
        by_no = {u.unit_no: u[m.region_column] for u in sorted(layer, key=lambda u: u.region_row_id)
                 if u.unit_no is not None and u[m.region_column] is not None}
        counts = (len(by_no), len(set(by_no.values())), sum(u.unit_no is None for u in layer))
        reasons = [name for name, hit in [("null_unit", counts[2]), ("no_features", not by_no), ("region_not_unique", counts[1] < counts[0])] if hit]
        assert tuple(got[m.region_row_id])[2:] == (sorted(aliases.values()), *counts, reasons)


def test_zone_aggregation(spark, sf_dir, live_items):
    # Geohash cell 'u' spans longitude 0..45 and latitude 45..90.
    since = dt.datetime(2024, 7, 1)
    numbers, count = defaultdict(list), 0
    for f in live_items:
        if f.datetime is None or f.datetime < since:
            continue
        if f.geom_type == "Point" and f.lon is not None and f.lat is not None:
            x, y = f.lon, f.lat
        elif f.geom_type != "Point" and f.rings:
            x, y = (sum(p[c] for p in f.rings) / len(f.rings) for c in ("x", "y"))
        else:
            continue
        if 0 <= x < 45 and 45 <= y < 90:
            count += 1
            for k, v in _object(f.properties).items():
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    numbers[k].append(v)
    got = {r.property: tuple(r)[1:] for r in item_jobs.zone_aggregation(spark, sf_dir, "u", since.replace(tzinfo=dt.timezone.utc)).collect()}
    assert numbers and set(got) == set(numbers)
    for k, v in numbers.items():
        assert got[k] == (len(v), pytest.approx(sum(v) / len(v), abs=1e-6), count)


def test_property_schema_inference(spark, sf_dir, live_items):
    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer" if -2**31 <= v < 2**31 else "bigint" if -2**63 <= v < 2**63 else "double"
        return {float: "double", str: "string"}.get(type(v), "jsonb")

    totals, values = defaultdict(int), defaultdict(list)
    for f in live_items:
        totals[f.catalog_id, f.collection_id] += 1
        for k, v in _object(f.properties).items():
            values[f.catalog_id, f.collection_id, k].append(v)
    want = {}
    for key, held in values.items():
        held = [v for v in held if v is not None]
        kinds = {kind(v) for v in held}
        fits = [t for t, allowed in [("boolean", {"boolean"}), ("integer", {"integer"}), ("bigint", {"integer", "bigint"}),
                                     ("double", {"integer", "bigint", "double"}), ("string", {"string"})] if kinds <= allowed]
        data_type = "string" if not held else fits[0] if fits else "jsonb"
        longest = max(map(len, held)) if held and data_type == "string" else None
        want[key] = (data_type, len(held), len(held) == totals[key[:2]], longest)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in item_jobs.property_schema_inference(spark, sf_dir).collect()}
    assert got == want


def test_catalog_hard_delete_leaves_nothing_of_the_catalog(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="terracat-catalog-") + "/o"
    first = {r.table_name: r for r in item_jobs.catalog_hard_delete(spark, sf_dir, out).collect()}
    assert len(first) == 12 and first["features"].removed > 0 and first["observations"].removed > 0
    for name, r in first.items():
        assert r.removed + r.kept == read_table(spark, sf_dir, name).count()
    again = item_jobs.catalog_hard_delete(spark, out, out + "-again").collect()
    # Observations go with the datastreams, which the first run has removed.
    assert {norm(r.removed) for r in again} == {0}


def test_whole_numbers_are_told_by_their_digits(spark):
    from decimal import Decimal
    texts = ["984", "984.0", "0.9999999999999999999999", "1e-30", "1.50e1", "1.5e0", "100e-2", "100e-3", "0e-9", "0.000", "+7.", "12.340e2", "-3.10E+1", "10"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", region_jobs.is_whole(F.col("t")).alias("whole")).collect()
    assert {r.t: r.whole for r in rows} == {t: Decimal(t) == Decimal(t).to_integral_value() for t in texts}
