"""Catalog tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def is_live() -> Column:
    """A stored row is live when it is neither soft-deleted nor in a lifecycle transition."""
    return F.col("deleted_at").isNull() & F.col("lifecycle_status").isNull()


def live(df: DataFrame) -> DataFrame:
    return df.filter(is_live())


def unique_copies(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop redelivered copies: rows equal in their key are identical, so a
    distinct over the needed columns (key included) keeps one of each. It plans
    as a hash aggregation with map-side combining, and the shuffle carries only
    the projected columns."""
    return (df.select(*cols) if cols else df).distinct()
