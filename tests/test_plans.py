"""Plan shape of every job: no Cartesian products or nested-loop joins, and the
Parquet scans read only the columns a job needs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re

import pytest

import terracat.plans as plans_pkg

def _jobs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"terracat.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "base"] and not name.startswith("_"):
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_cartesian_or_nested_loop_join(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    from terracat.plans import feature_queries
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(feature_queries.bbox_filter(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = re.search(r"FileScan parquet \[(.*?)\]", scan).group(1)
    assert "properties" not in columns and "rings" not in columns and "title" not in columns
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", scan).group(1)
    assert "IsNull(deleted_at)" in pushed and "LessThanOrEqual(bbox.xmin,40.0)" in pushed


def test_reference_systems_are_parsed_once_a_building(spark, sf_dir):
    from terracat.plans import asset_jobs
    assert _plan(asset_jobs.building_measures(spark, sf_dir)).count("regexp_extract(") == 1


def test_ranks_are_picked_without_another_pass_over_the_readings(spark, sf_dir):
    from terracat.plans import sensor_jobs
    plan = _plan(sensor_jobs.datastream_p95(spark, sf_dir))
    assert "obs_id" not in plan and "SortMergeJoin" not in plan
