"""Every job that states its result in SQL is compared with DuckDB on the same tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import terracat.plans as plans_pkg
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql


def _jobs_with_sql():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"terracat.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("job,sql", _jobs_with_sql())
def test_job_matches_sql(spark, sf_dir, con, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_sql(con, sql))
