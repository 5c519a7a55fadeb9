"""Identity and access jobs: role hierarchy closure and effective grants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.operators.graph import transitive_closure
from terracat.session import prepare
from terracat.sources.tables import read_table


def role_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every (role, descendant) pair with the shortest edge count, cycle safe."""
    prepare(spark)
    edges = read_table(spark, base, "role_edges")
    c = transitive_closure(edges, "parent_role", "child_role")
    return c.select(F.col("a").alias("role"), F.col("b").alias("descendant"), F.col("depth").cast("int"))


ROLE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_role AS a, child_role AS b FROM role_edges),
walk(a, b, depth) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT w.a, e.b, w.depth + 1 FROM walk w JOIN e ON w.b = e.a WHERE w.depth < 64)
SELECT a AS role, b AS descendant, CAST(min(depth) AS INT) AS depth FROM walk GROUP BY a, b
"""

GRANTS_NOW = datetime(2025, 1, 15, tzinfo=timezone.utc)


def effective_grants(spark: SparkSession, base: str) -> DataFrame:
    """Each principal's effective roles at an instant from active grants and the hierarchy."""
    prepare(spark)
    now = F.lit(GRANTS_NOW)
    grants = read_table(spark, base, "grants").filter(
        (F.col("valid_from") <= now) & (F.col("valid_until").isNull() | (now < F.col("valid_until"))))
    g = grants.select("principal_id", F.coalesce("catalog_id", F.lit("*")).alias("catalog_scope"),
                      F.coalesce("resource", F.lit("*")).alias("resource_scope"), "role")
    closure = role_closure(spark, base).select(F.col("role").alias("_r"), F.col("descendant"))
    inherited = g.join(closure, g["role"] == closure["_r"]).select(
        "principal_id", "catalog_scope", "resource_scope", F.col("descendant").alias("role"))
    return g.unionByName(inherited).distinct()


EFFECTIVE_GRANTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_role AS a, child_role AS b FROM role_edges),
walk(a, b) AS (SELECT a, b FROM e UNION SELECT w.a, e.b FROM walk w JOIN e ON w.b = e.a),
g AS (SELECT principal_id, coalesce(catalog_id, '*') AS catalog_scope, coalesce(resource, '*') AS resource_scope, role
      FROM grants WHERE valid_from <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
        AND (valid_until IS NULL OR TIMESTAMPTZ '2025-01-15 00:00:00+00' < valid_until))
SELECT DISTINCT * FROM (SELECT * FROM g UNION ALL
  SELECT principal_id, catalog_scope, resource_scope, walk.b FROM g JOIN walk ON g.role = walk.a)
"""
