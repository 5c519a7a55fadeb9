"""Streams over sensor observations: validated ingest with quarantine, hourly
means with a lateness rule, and the latest reading per datastream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import jsonprops as J
from terracat.operators.paging import prefix_max_before
from terracat.operators.timeseries import MISSING_VALUE
from terracat.streaming import schemas
from terracat.streaming.access_streams import _batch_ids, _previous
from terracat.streaming.sources import read_stream, run_to_end


def classify_readings(stream: DataFrame, datastreams: DataFrame) -> DataFrame:
    """Add ``reason``: unknown_datastream, missing_value or bad_quality (first that applies), else null."""
    known = datastreams.select(F.col("datastream_id").alias("_ds"), F.lit(True).alias("_known")).distinct()
    j = stream.join(known, stream["datastream_id"] == known["_ds"], "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_datastream")
              .when(F.col("result_value").isNull() | (F.col("result_value") == MISSING_VALUE), "missing_value")
              .when(F.col("result_quality").isNotNull() & ((F.col("result_quality") < 0) | (F.col("result_quality") > 1)),
                    "bad_quality"))
    return j.withColumn("reason", reason).drop("_ds", "_known")


def ingest_observations(spark: SparkSession, source: str, datastreams: DataFrame, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Validated, deduplicated readings appended to a day-partitioned table; bad rows quarantined.

    Two exactly-once file sinks read the same source: good rows (partitioned by
    UTC day of measurement) and quarantined rows with a reason. Redelivered
    obs_ids are dropped by streaming deduplication kept in each checkpoint.
    """
    s = read_stream(spark, source, schemas.OBSERVATIONS, max_files_per_trigger).dropDuplicates(["obs_id"])
    c = classify_readings(s, datastreams)
    good = c.filter(F.col("reason").isNull()).select(
        "obs_id", "datastream_id", F.to_date("phenomenon_time").alias("day"), "phenomenon_time", "result_value",
        J.text_value(J.parse("parameters"), "qc").alias("qc"))
    bad = c.filter(F.col("reason").isNotNull()).select("obs_id", "datastream_id", "phenomenon_time", "result_time",
                                                       "result_value", "result_quality", "reason")
    q1 = (good.writeStream.format("parquet").outputMode("append").partitionBy("day")
          .option("checkpointLocation", f"{out}/_checkpoint_good").trigger(availableNow=True).start(f"{out}/readings"))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{out}/_checkpoint_quarantine").trigger(availableNow=True).start(f"{out}/quarantine"))
    run_to_end(q1)
    run_to_end(q2)
    return spark.read.parquet(f"{out}/readings")


def hourly_means(spark: SparkSession, source: str, out: str, allowed_lateness_s: int = 7200,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly mean per datastream by measurement time, dropping rows that arrive too late.

    Arrival order is (result_time, obs_id). The watermark seen by a row is the
    greatest phenomenon_time of earlier rows minus ``allowed_lateness_s``; a
    row whose hour window ended before it is dropped. The greatest time is
    carried between micro-batches; sums and counts accumulate per batch id.
    Each obs_id counts once (streaming deduplication state in the checkpoint).
    """
    s = read_stream(spark, source, schemas.OBSERVATIONS, max_files_per_trigger).dropDuplicates(["obs_id"])
    state = f"{out}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        prev_max, prev = _previous(sp, state, batch_id)
        rows = batch.select("obs_id", "datastream_id", "phenomenon_time", "result_time", "result_value",
                           F.unix_micros("phenomenon_time").cast("double").alias("_v"))
        rows = prefix_max_before(rows, [F.col("result_time").asc(), F.col("obs_id").asc()], "_v")
        if prev_max is not None:
            rows = rows.withColumn("_max_before", F.greatest("_max_before", F.lit(float(prev_max))))
        wstart = F.date_trunc("hour", "phenomenon_time")
        wend_us = F.unix_micros(wstart).cast("double") + 3600 * 1e6
        late = wend_us < F.col("_max_before") - allowed_lateness_s * 1e6
        ok = rows.filter(~F.coalesce(late, F.lit(False)) & F.col("result_value").isNotNull()
                         & (F.col("result_value") != MISSING_VALUE))
        agg = ok.groupBy("datastream_id", wstart.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("result_value").alias("total"))
        if prev is not None:
            agg = agg.unionByName(prev).groupBy("datastream_id", "window_start").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"))
        agg.write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")
        m = rows.agg(F.max("_v").alias("m"))
        if prev_max is not None:
            m = m.select(F.greatest("m", F.lit(float(prev_max))).alias("m"))
        m.write.mode("overwrite").parquet(f"{state}/max/batch={batch_id}")

    q = (s.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    ids = _batch_ids(spark, state)
    if not ids:
        return spark.createDataFrame([], "datastream_id string, window_start timestamp, n bigint, mean_value double")
    c = spark.read.parquet(f"{state}/counts/batch={ids[-1]}")
    return c.select("datastream_id", "window_start", "n", (F.col("total") / F.col("n")).alias("mean_value"))


def latest_per_datastream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest reading of each datastream (greatest phenomenon_time, then result_time,
    then obs_id) as a continuously replaced feed table."""
    s = read_stream(spark, source, schemas.OBSERVATIONS, max_files_per_trigger)
    agg = s.groupBy("datastream_id").agg(F.max(F.struct("phenomenon_time", "result_time", "obs_id", "result_value")).alias("m"))
    feed = f"{out}/feed"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("datastream_id", "m.obs_id", "m.phenomenon_time", "m.result_value") \
            .orderBy(F.col("phenomenon_time").desc()).write.mode("overwrite").parquet(feed)

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(feed)
