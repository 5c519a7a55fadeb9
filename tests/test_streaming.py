"""Streaming jobs: restart from a checkpoint without loss or repeats, and the
lateness rules checked against a row-by-row replay."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F


def _folder():
    return tempfile.mkdtemp(prefix="terracat-stream-test-") + "/d"


def _access_rows(n, seed=1, late_every=0):
    rnd = random.Random(seed)
    t = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        t = t + dt.timedelta(minutes=rnd.randint(0, 40))
        ts = t - dt.timedelta(hours=rnd.choice([1.5, 2.5, 3.5, 5])) if late_every and i % late_every == 0 else t
        rows.append((i, ts, "cat", f"user-{rnd.randint(0, 3)}" if i % 9 else None, "10.0.0.1", rnd.choice(["get", "GET", "Post"]),
                     "/items", rnd.choice([200, 404, 500]), float(rnd.randint(1, 90)), "ua", None,
                     # Made-up personal data for the scrub step.
                     "contact a.b@example.com" if i % 5 == 0 else None))
    return rows


def test_harvest_resumes_from_the_cursor(spark):
    from pyspark.sql import types as T
    from terracat.streaming.harvest import harvest_pages
    src, out = _folder(), _folder()
    schema = T.StructType([T.StructField("feature_uid", T.StringType()), T.StructField("collection_id", T.StringType()),
                           T.StructField("page", T.IntegerType())])
    rows = [(f"u{c}{i:03d}", f"c{c}", i // 10) for c in range(2) for i in range(45)]
    df = spark.createDataFrame(rows, schema)
    first = df.filter(F.col("page") < 2)
    for (c, p) in sorted({(r[1], r[2]) for r in rows if r[2] < 2}):
        first.filter((F.col("collection_id") == c) & (F.col("page") == p)).coalesce(1).write.parquet(f"{src}/{c}-{p}")
    harvest_pages(spark, f"{src}/*/*.parquet", schema, out, pages_per_batch=1)
    for (c, p) in sorted({(r[1], r[2]) for r in rows if r[2] >= 2}):
        df.filter((F.col("collection_id") == c) & (F.col("page") == p)).coalesce(1).write.parquet(f"{src}/{c}-{p}")
    got = harvest_pages(spark, f"{src}/*/*.parquet", schema, out, pages_per_batch=1).collect()
    again = harvest_pages(spark, f"{src}/*/*.parquet", schema, out, pages_per_batch=1).collect()
    assert sorted((r.feature_uid, r.collection_id, r.page) for r in got) == sorted(rows)
    assert len(again) == len(rows)
    cursor = spark.read.parquet(f"{out}/cursor").select("collection_id", "page", "done").collect()
    assert sorted((r.collection_id, r.page) for r in cursor) == sorted({(r[1], r[2]) for r in rows})
