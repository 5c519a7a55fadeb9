"""Exact sums of decimal texts, and requests that fail on their own."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from terracat.operators import aggregations as A


def _stats(spark, texts):
    df = spark.createDataFrame([(1, t) for t in texts], "g int, t string")
    return A.numeric_stats(df, F.col("t"), ["g"]).first()


def test_numeric_stats_keep_every_digit(spark):
    assert _stats(spark, ["0.123456789012"]).sum_value == 0.123456789012
    assert _stats(spark, ["-0.5", "0.25"]).sum_value == -0.25
    assert _stats(spark, ["0.1"] * 10).sum_value == 1.0
    assert _stats(spark, ["9" * 30, "-" + "9" * 30, "0.5"]).sum_value == 0.5
    long = _stats(spark, ["9" * 60, "1"])
    assert (long.value_count, long.max_value, long.min_value) == (2, 1e60, 1.0)
    assert tuple(_stats(spark, [None]))[1:] == (0, None, None, None, None)


def test_a_failing_aggregation_leaves_the_others(spark):
    def count(df):
        return A.long_metrics(df, {"count": F.count(F.lit(1))})

    def fails_when_planned(df):
        return df.select("no_such_column")

    def fails_when_run(df):
        return A.long_metrics(df, {"max": F.max(F.raise_error(F.lit("broken row")).cast("double"))})

    out = A.multi_aggregations(spark.range(3).toDF("x"), [("a", count), ("b", fails_when_planned), ("c", fails_when_run)],
                               tempfile.mkdtemp(prefix="terracat-agg-") + "/o")
    assert sorted((r.agg, r.metric, r.value) for r in out.collect()) == [("a", "count", 3.0), ("b", "error", None), ("c", "error", None)]
