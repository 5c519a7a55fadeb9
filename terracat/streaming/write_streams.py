"""Micro-batch upsert sink for the write log.

Each micro-batch of write requests is reduced to the last operation per item
(catalog, collection, external id) and stored as a delta under its batch id
(rewritten identically on replay). The current state of an item is the newest
delta over the stored table, resolved when read: no micro-batch rewrites the
whole table, and compaction can fold old deltas into a new base at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.streaming import schemas
from terracat.streaming.sources import read_stream, run_to_end

ITEM = ["catalog_id", "collection_id", "external_id"]


def last_op_per_item(writes: DataFrame) -> DataFrame:
    """Reduce writes to the last operation (greatest write_id) per item."""
    w = writes.filter(F.col("external_id").isNotNull())
    best = w.groupBy(*ITEM).agg(F.max(F.struct("write_id", "op", "properties", "lon", "lat", "received_at")).alias("_l"))
    return best.select(*ITEM, F.col("_l.write_id").alias("write_id"), F.col("_l.op").alias("op"),
                       F.col("_l.properties").alias("properties"), F.col("_l.lon").alias("lon"),
                       F.col("_l.lat").alias("lat"), F.col("_l.received_at").alias("received_at"))


def stream_upserts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Write one coalesced delta per micro-batch under ``out/deltas/batch=<id>``."""
    s = read_stream(spark, source, schemas.FEATURE_WRITES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        last_op_per_item(batch).withColumn("batch", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{out}/deltas/batch={batch_id}")

    q = (s.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)


def current_items(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """Item states: the newest delta (by batch, then write_id) over the stored live items."""
    deltas = spark.read.parquet(f"{out}/deltas")
    base = stored.filter(F.col("external_id").isNotNull()).select(*ITEM).distinct() \
        .select(*ITEM, F.lit(-1).cast("long").alias("batch"), F.lit(None).cast("long").alias("write_id"),
                F.lit("stored").alias("op"))
    both = base.unionByName(deltas.select(*ITEM, "batch", "write_id", "op"))
    cur = both.groupBy(*ITEM).agg(F.max(F.struct("batch", "write_id", "op")).alias("_c"))
    return cur.select(*ITEM, F.col("_c.write_id").alias("last_write_id"), F.col("_c.op").alias("last_op"))
