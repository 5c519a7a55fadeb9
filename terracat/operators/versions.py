"""Version history: latest version per item, validity closing, new-version
(type-2) writes and as-of reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.operators.paging import neighbours_in_group


def latest_per_key(df: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row greatest in ``order`` (a struct max: partial aggregation, no sort)."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order]))
    out = df.groupBy(*key).agg(best.alias("_b"))
    return out.select(*key, *[F.col(f"_b.{c}").alias(c) for c in dict.fromkeys([*order, *cols]) if c not in key])


def close_versions(df: DataFrame, key: list[str], order: list[str], valid_from: str = "valid_from",
                   valid_to: str = "valid_to") -> DataFrame:
    """Set each version's end to the next version's start within its item.

    The last version keeps its stored end. Adds ``changed`` (null-safe). Rows
    whose key has a null component pass through unchanged. The next version is
    found by a range-partitioned neighbour scan, so one item with very many
    versions is still spread over many tasks.
    """
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = neighbours_in_group(df.filter(has_key), key, [F.col(c).asc() for c in order], [valid_from])
    keyed = keyed.withColumn("_new_to", F.coalesce(F.col(f"_next_{valid_from}"), F.col(valid_to)))
    keyed = keyed.withColumn("changed", ~F.col("_new_to").eqNullSafe(F.col(valid_to))) \
        .withColumn(valid_to, F.col("_new_to")).drop("_new_to", f"_prev_{valid_from}", f"_next_{valid_from}")
    loose = df.filter(~has_key).withColumn("changed", F.lit(False))
    return keyed.unionByName(loose)


def new_versions(current: DataFrame, writes: DataFrame, key: list[str], effective: Column,
                 order_col: str = "write_id") -> tuple[DataFrame, DataFrame]:
    """Apply writes under the new-version policy.

    ``current`` holds at most one open version per item; each write (in
    ``order_col`` order) closes the open version at its effective instant and
    opens a new one. Only keys and instants are ordered; further columns of
    ``writes`` join the new versions by ``order_col``, which is unique.
    Returns (new version rows, closed stored rows).
    """
    ws = neighbours_in_group(writes.select(*key, order_col, effective.alias("_t")), key, [F.col(order_col).asc()], ["_t"])
    added = ws.select(order_col, F.col("_t").alias("valid_from"), F.col("_next__t").alias("valid_to")) \
        .join(writes.drop("valid_from", "valid_to"), order_col)
    first = ws.groupBy(*key).agg(F.min(F.struct(order_col, "_t")).alias("_f"))
    closed = current.join(first, key, "inner").withColumn("valid_to", F.col("_f._t")).drop("_f")
    return added, closed
