"""Batch jobs over the event outbox (work_events): current state, retries,
dead letters, missing work and search."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.operators import versions as V
from terracat.session import prepare, run_folder
from terracat.sources.tables import read_table, unique_copies

# Back-off seconds before retry attempt n (index min(retry_count, 4)).
RETRY_BACKOFF_S = [1, 5, 30, 300, 1800]
DEFAULT_MAX_RETRIES = 3
EVENT_COLS = ["day", "shard", "catalog_id", "collection_id", "scope", "event_type", "status",
              "payload", "max_retries", "created_at", "processed_at"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "work_events")


def current_state(events: DataFrame) -> DataFrame:
    """Each event's row with the greatest retry_count (attempt rows are copies per count)."""
    return V.latest_per_key(events, ["event_id"], ["retry_count"], EVENT_COLS)


def event_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per (day, shard, current status)."""
    cur = current_state(_events(spark, base))
    return cur.groupBy("day", "shard", "status").agg(F.count(F.lit(1)).alias("events"))


CURRENT_EVENTS_CTE = """cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY retry_count DESC) AS rn
                  FROM work_events) WHERE rn = 1)"""

EVENT_STATUS_COUNTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT day, shard, status, count(*) AS events FROM cur GROUP BY day, shard, status
"""


def retry_routing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Failed deliveries routed to a back-off retry or to the dead-letter table."""
    cur = current_state(_events(spark, base)).filter(F.col("status") == "FAILED")
    limit = F.coalesce("max_retries", F.lit(DEFAULT_MAX_RETRIES))
    dead = (F.col("retry_count") + 1) >= limit
    backoff = F.element_at(F.array(*[F.lit(s) for s in RETRY_BACKOFF_S]),
                           (F.least(F.col("retry_count"), F.lit(len(RETRY_BACKOFF_S) - 1)) + 1).cast("int"))
    routed = cur.select(
        "event_id",
        F.when(dead, "dead_letter").otherwise("pending").alias("route"),
        (F.col("retry_count") + 1).cast("int").alias("new_retry_count"),
        F.when(dead, F.lit(None).cast("timestamp")).otherwise(
            F.timestamp_add("SECOND", backoff, F.col("processed_at"))).alias("next_attempt_at"))
    target = out or run_folder(spark, "retry_routing")
    routed.filter(F.col("route") == "dead_letter").write.mode("overwrite").parquet(f"{target}/dead_letter")
    routed.filter(F.col("route") == "pending").write.mode("overwrite").parquet(f"{target}/pending")
    return spark.read.parquet(f"{target}/dead_letter").unionByName(spark.read.parquet(f"{target}/pending"))


RETRY_ROUTING_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT event_id,
  CASE WHEN retry_count + 1 >= coalesce(max_retries, 3) THEN 'dead_letter' ELSE 'pending' END AS route,
  CAST(retry_count + 1 AS INT) AS new_retry_count,
  CASE WHEN retry_count + 1 >= coalesce(max_retries, 3) THEN NULL
       ELSE processed_at + to_seconds([1, 5, 30, 300, 1800][least(retry_count, 4) + 1]) END AS next_attempt_at
FROM cur WHERE status = 'FAILED'
"""

REQUEUE_TYPES = ["item.updated", "item.created"]


def dead_letter_requeue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Dead-lettered events of chosen types put back to PENDING with attempts reset."""
    ev = _events(spark, base)
    cur = current_state(ev)
    chosen = cur.filter((F.col("status") == "DEAD_LETTER") & F.col("event_type").isin(*REQUEUE_TYPES))
    target = out or run_folder(spark, "dead_letter_requeue")
    requeued = chosen.select("event_id", *[c for c in EVENT_COLS if c not in ("status", "processed_at")],
                             F.lit("PENDING").alias("status"), F.lit(0).alias("retry_count"),
                             F.lit(None).cast("timestamp").alias("processed_at"))
    rest = ev.join(chosen.select("event_id"), "event_id", "left_anti")
    rest.unionByName(requeued.select(*rest.columns)).write.mode("overwrite").parquet(f"{target}/work_events")
    return chosen.select("event_id", "event_type", F.col("retry_count").cast("int").alias("previous_retry_count"))


DEAD_LETTER_REQUEUE_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT event_id, event_type, retry_count AS previous_retry_count FROM cur
WHERE status = 'DEAD_LETTER' AND event_type IN ('item.updated', 'item.created')
"""

MISSING_NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)


def missing_work_detection(spark: SparkSession, base: str) -> DataFrame:
    """Recent events (14-day look-back, 1-hour grace) that never completed."""
    ev = _events(spark, base)
    lo, hi = F.lit(MISSING_NOW - timedelta(days=14)), F.lit(MISSING_NOW - timedelta(hours=1))
    cand = ev.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi)).select("event_id").distinct()
    done = ev.filter(F.col("status") == "COMPLETED").select("event_id")
    missing = cand.join(done, "event_id", "left_anti")
    cur = current_state(ev.join(missing, "event_id", "left_semi"))
    return cur.select("event_id", "event_type", "created_at", F.col("status").alias("last_status"))


MISSING_WORK_DETECTION_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
cand AS (SELECT DISTINCT event_id FROM work_events
         WHERE created_at >= TIMESTAMPTZ '2025-03-18 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-31 23:00:00+00')
SELECT c.event_id, c.event_type, c.created_at, c.status AS last_status FROM cur c JOIN cand USING (event_id)
WHERE NOT EXISTS (SELECT 1 FROM work_events w WHERE w.event_id = c.event_id AND w.status = 'COMPLETED')
"""

SEARCH_LOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
SEARCH_HIGH = datetime(2025, 3, 1, tzinfo=timezone.utc)


def event_search(spark: SparkSession, base: str) -> DataFrame:
    """Failed or dead-lettered item.updated events of city-parcels in February 2025."""
    ev = _events(spark, base)
    hit = ev.filter((F.col("event_type") == "item.updated") & (F.col("catalog_id") == "city-parcels")
                    & F.col("status").isin("FAILED", "DEAD_LETTER")
                    & (F.col("created_at") >= F.lit(SEARCH_LOW)) & (F.col("created_at") < F.lit(SEARCH_HIGH)))
    return unique_copies(hit, ["event_id", "retry_count", "status", "created_at"])


EVENT_SEARCH_SQL = """
SELECT DISTINCT event_id, retry_count, status, created_at FROM work_events
WHERE event_type = 'item.updated' AND catalog_id = 'city-parcels' AND status IN ('FAILED', 'DEAD_LETTER')
  AND created_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""
