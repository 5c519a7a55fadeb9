"""Incremental harvest of page files with a resume cursor.

Pages arrive as files; each micro-batch takes the next page files, appends
their records and commits a cursor row (collection, page, done) for every page
it finished. Outputs are written under the batch id, so a replayed batch
rewrites the same files; the stream checkpoint records which files were taken,
so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terracat.streaming.sources import read_stream, run_to_end


def harvest_pages(spark: SparkSession, pages: str, schema: StructType, out: str,
                  pages_per_batch: int = 8) -> DataFrame:
    """Harvest the page files now present in ``pages`` into ``out/records``, with a
    cursor in ``out/cursor``; a later call with the same ``out`` takes only new pages."""
    s = read_stream(spark, pages, schema, pages_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
        batch.groupBy("collection_id", "page").agg(F.count(F.lit(1)).alias("records")) \
            .withColumn("done", F.lit(True)).write.mode("overwrite").parquet(f"{out}/cursor/batch={batch_id}")

    q = (s.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{out}/records").drop("batch")
