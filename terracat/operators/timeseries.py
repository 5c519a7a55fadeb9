"""Time-series operators for sensor observations and trajectories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.sources.tables import unique_copies

MISSING_VALUE = -9999.0


def valid_readings(obs: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct observations (redelivered copies removed) with a real value,
    projected to ``cols`` (result_value and obs_id are always kept)."""
    keep = list(dict.fromkeys(["obs_id", "result_value", *cols]))
    return unique_copies(obs, keep).filter(
        F.col("result_value").isNotNull() & (F.col("result_value") != MISSING_VALUE))


def sessions(df: DataFrame, key: str, t: str, gap_seconds: int) -> DataFrame:
    """Activity sessions per key: a new one starts after a gap longer than ``gap_seconds``.

    Gaps are found first inside (key, UTC day) groups; the resulting sessions,
    far fewer than rows, are then chained across day boundaries. Output: key,
    session_start, session_end (= last instant + gap), n.
    """
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    d = df.select(key, F.col(t).alias("_t"), F.to_date(t).alias("_day"))
    w1 = Window.partitionBy(key, "_day").orderBy("_t")
    prev = F.lag("_t").over(w1)
    d = d.withColumn("_new", F.when(prev.isNull() | (F.col("_t") > prev + gap), 1).otherwise(0))
    d = d.withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    day_sessions = d.groupBy(key, "_day", "_sid").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n"))
    w2 = Window.partitionBy(key).orderBy("_s", "_e")
    prev_end = F.lag("_e").over(w2)
    s = day_sessions.withColumn("_new", F.when(prev_end.isNull() | (F.col("_s") > prev_end + gap), 1).otherwise(0))
    s = s.withColumn("_sid2", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = s.groupBy(key, "_sid2").agg(F.min("_s").alias("session_start"), F.max("_e").alias("_last"),
                                       F.sum("_n").alias("n"))
    return out.select(key, "session_start", (F.col("_last") + gap).alias("session_end"), "n")


def track_steps(tracks: DataFrame, radius: float = geo.EARTH_RADIUS_M) -> DataFrame:
    """Consecutive point pairs of each segment (positions paired up to the shorter array).

    Output: segment_id, mf_id, step (1-based), t_start, t_end, distance_m,
    duration_s, speed_mps (null when duration <= 0).
    """
    n = F.least(F.size("datetimes"), F.size("coordinates"))
    base = tracks.select("segment_id", "mf_id", "datetimes", "coordinates", n.alias("_n")).filter(F.col("_n") >= 2)
    steps = base.select("segment_id", "mf_id", "datetimes", "coordinates",
                        F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("step"))
    a = F.element_at("coordinates", F.col("step"))
    b = F.element_at("coordinates", F.col("step") + 1)
    t0 = F.element_at("datetimes", F.col("step"))
    t1 = F.element_at("datetimes", F.col("step") + 1)
    dist = geo.haversine_m(F.element_at(a, 1), F.element_at(a, 2), F.element_at(b, 1), F.element_at(b, 2), radius)
    dur = (F.unix_micros(t1) - F.unix_micros(t0)).cast("double") / 1e6
    out = steps.select("segment_id", "mf_id", F.col("step").cast("int"), t0.alias("t_start"), t1.alias("t_end"),
                       dist.alias("distance_m"), dur.alias("duration_s"))
    return out.withColumn("speed_mps", F.when(F.col("duration_s") > 0, F.col("distance_m") / F.col("duration_s")))


def any_position_in(tracks: DataFrame, low, high, box: tuple[float, float, float, float]) -> Column:
    """Some paired position has its instant in [low, high] and its point in the box."""
    x0, y0, x1, y1 = box
    n = F.least(F.size("datetimes"), F.size("coordinates"))

    def hit(i):
        t = F.element_at("datetimes", i)
        c = F.element_at("coordinates", i)
        lon, lat = F.element_at(c, 1), F.element_at(c, 2)
        return (t >= F.lit(low)) & (t <= F.lit(high)) & lon.between(x0, x1) & lat.between(y0, y1)

    return F.when(n >= 1, F.exists(F.sequence(F.lit(1), n), hit)).otherwise(F.lit(False))
