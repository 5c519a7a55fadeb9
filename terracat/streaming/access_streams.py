"""Streams over the API request log: scrubbed ingest, rolling usage windows and
per-principal tumbling counters with expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions.text import scrub_pii
from terracat.operators.paging import prefix_max_before
from terracat.streaming import schemas
from terracat.streaming.sources import read_stream, run_to_end


def scrubbed_requests(stream: DataFrame) -> DataFrame:
    """Request rows with upper-cased method, scrubbed details and their UTC month."""
    return stream.select("request_id", "ts", F.trunc(F.to_date("ts"), "month").alias("month"),
                         F.upper("method").alias("method"), "status_code", scrub_pii(F.col("details")).alias("details"))


def ingest_access_log(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append scrubbed request records to a month-partitioned Parquet table.

    The file sink commits each micro-batch exactly once; the checkpoint under
    ``out`` makes a restarted run continue after the last committed batch.
    """
    s = read_stream(spark, source, schemas.ACCESS_LOG, max_files_per_trigger)
    q = (scrubbed_requests(s).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out}/_checkpoint").partitionBy("month")
         .trigger(availableNow=True).start(f"{out}/table"))
    run_to_end(q)
    return spark.read.parquet(f"{out}/table")


def rolling_usage(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests, errors and mean latency over 1-hour windows sliding by 15 minutes.

    No row is dropped as late, so the aggregate keeps every window and each
    micro-batch rewrites the complete result table.
    """
    s = read_stream(spark, source, schemas.ACCESS_LOG, max_files_per_trigger)
    agg = s.groupBy(F.window("ts", "1 hour", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("status_code") >= 500, 1).otherwise(0)).cast("long").alias("errors"),
        F.avg("processing_time_ms").alias("mean_latency_ms"))
    result = f"{out}/windows"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "requests", "errors", "mean_latency_ms").write.mode("overwrite").parquet(result)

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(result)


def usage_counters(spark: SparkSession, source: str, out: str, window_s: int = 3600,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Tumbling request counters per (principal, window) with expiry.

    window_start = floor(epoch / w) * w; expires_at = window_start + 2w. In
    arrival order (request_id), a row is late and not counted when its
    expires_at is not after (greatest ts seen before it) - w. The greatest ts
    is carried from batch to batch; counts accumulate in a table rewritten per
    batch id, so a replayed batch writes the same files again.
    """
    s = read_stream(spark, source, schemas.ACCESS_LOG, max_files_per_trigger)
    state = f"{out}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        prev_max, prev_counts = _previous(sp, state, batch_id)
        rows = batch.select("request_id", "principal_id", "ts", F.unix_micros("ts").cast("double").alias("_v"))
        rows = prefix_max_before(rows, [F.col("request_id").asc()], "_v")
        if prev_max is not None:
            rows = rows.withColumn("_max_before", F.greatest("_max_before", F.lit(float(prev_max))))
        start_s = F.floor(F.unix_seconds("ts") / window_s) * window_s
        rows = rows.withColumn("_start", start_s)
        late = (F.col("_start") + 2 * window_s) * 1_000_000.0 <= F.col("_max_before") - window_s * 1_000_000.0
        counted = rows.filter(F.col("principal_id").isNotNull() & ~F.coalesce(late, F.lit(False)))
        new = counted.groupBy("principal_id", "_start").agg(F.count(F.lit(1)).alias("count"))
        if prev_counts is not None:
            new = new.unionByName(prev_counts).groupBy("principal_id", "_start").agg(F.sum("count").alias("count"))
        new.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        batch_max = rows.agg(F.max("_v").alias("m"))
        if prev_max is not None:
            batch_max = batch_max.select(F.greatest("m", F.lit(float(prev_max))).alias("m"))
        batch_max.write.mode("overwrite").parquet(f"{state}/max/batch={batch_id}")

    q = (s.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    last = _last_batch(spark, state)
    if last is None:
        return spark.createDataFrame([], "principal_id string, window_start timestamp, count bigint, expires_at timestamp")
    c = spark.read.parquet(f"{state}/counts/batch={last}")
    return c.select("principal_id", F.timestamp_seconds("_start").alias("window_start"), "count",
                    F.timestamp_seconds(F.col("_start") + 2 * window_s).alias("expires_at"))


def _batch_ids(spark: SparkSession, state: str) -> list[int]:
    """Committed batch ids under ``state/max`` (one small directory listing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{state}/max")
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
                  if st.getPath().getName().startswith("batch="))


def _last_batch(spark: SparkSession, state: str):
    ids = _batch_ids(spark, state)
    return ids[-1] if ids else None


def _previous(spark: SparkSession, state: str, batch_id: int):
    """State carried into ``batch_id``: (max value, counts) of the latest earlier batch.

    A replayed batch ignores its own earlier, possibly partial, output.
    """
    earlier = [b for b in _batch_ids(spark, state) if b < batch_id]
    if not earlier:
        return None, None
    last = earlier[-1]
    m = spark.read.parquet(f"{state}/max/batch={last}").first()["m"]
    return m, spark.read.parquet(f"{state}/counts/batch={last}")
