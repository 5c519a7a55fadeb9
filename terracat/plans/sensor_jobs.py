"""Jobs over sensor observations, datastreams, systems and moving-feature tracks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.operators import paging as P
from terracat.operators import timeseries as TS
from terracat.session import prepare
from terracat.sources.tables import read_table, unique_copies

VALID_OBS_CTE = """vo AS (SELECT DISTINCT ON (obs_id) * FROM observations
               WHERE result_value IS NOT NULL AND result_value <> -9999.0)"""


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def datastream_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily reading statistics per datastream with its property and unit."""
    obs = TS.valid_readings(_t(spark, base, "observations"), ["datastream_id", "phenomenon_time", "result_quality"])
    daily = obs.groupBy("datastream_id", F.to_date("phenomenon_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("result_value").alias("min_value"),
        F.max("result_value").alias("max_value"), F.avg("result_value").alias("mean_value"),
        F.avg("result_quality").alias("mean_quality"))
    ds = _t(spark, base, "datastreams").select("datastream_id", "observed_property", "unit_of_measurement")
    return daily.join(ds, "datastream_id", "left").select(
        "datastream_id", "day", "observed_property", "unit_of_measurement", "n", "min_value", "max_value",
        "mean_value", "mean_quality")


DATASTREAM_DAILY_STATS_SQL = f"""
WITH {VALID_OBS_CTE}
SELECT vo.datastream_id, CAST(phenomenon_time AT TIME ZONE 'UTC' AS DATE) AS day,
  any_value(d.observed_property) AS observed_property, any_value(d.unit_of_measurement) AS unit_of_measurement,
  count(*) AS n, min(result_value) AS min_value, max(result_value) AS max_value, avg(result_value) AS mean_value,
  avg(result_quality) AS mean_quality
FROM vo LEFT JOIN datastreams d ON vo.datastream_id = d.datastream_id GROUP BY 1, 2
"""


def datastream_p95(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank p95 and maximum of each datastream's valid readings."""
    obs = TS.valid_readings(_t(spark, base, "observations"), ["datastream_id"]).select("datastream_id", "result_value")
    r = P.nearest_rank(obs, ["datastream_id"], "result_value", 0.95)
    return r.select("datastream_id", "n", F.col("p_value").alias("p95"), "max_value")


DATASTREAM_P95_SQL = f"""
WITH {VALID_OBS_CTE},
r AS (SELECT datastream_id, result_value, row_number() OVER (PARTITION BY datastream_id ORDER BY result_value) - 1 AS i,
        count(*) OVER (PARTITION BY datastream_id) AS n, max(result_value) OVER (PARTITION BY datastream_id) AS mx FROM vo)
SELECT datastream_id, n, result_value AS p95, mx AS max_value FROM r WHERE i = round_even(0.95 * (n - 1), 0)
"""


def approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p95 of readings per observed property (rank error <= 0.01 %)."""
    obs = TS.valid_readings(_t(spark, base, "observations"), ["datastream_id"])
    ds = _t(spark, base, "datastreams").select("datastream_id", "observed_property")
    q = obs.join(ds, "datastream_id").groupBy("observed_property").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("result_value", [0.5, 0.95], 10000).alias("_q"))
    return q.select("observed_property", "n", F.col("_q")[0].alias("approx_p50"), F.col("_q")[1].alias("approx_p95"))


def deployed_system_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings per system taken inside versus outside its deployment period."""
    obs = unique_copies(_t(spark, base, "observations"), ["obs_id", "datastream_id", "phenomenon_time"])
    ds = _t(spark, base, "datastreams").select("datastream_id", "system_id")
    sy = _t(spark, base, "systems").select("system_id", "deployed_from", "deployed_to")
    j = obs.join(ds, "datastream_id").join(sy, "system_id")
    inside = (F.col("deployed_from") <= F.col("phenomenon_time")) & (
        F.col("deployed_to").isNull() | (F.col("phenomenon_time") < F.col("deployed_to")))
    return j.groupBy("system_id").agg(F.sum(F.when(inside, 1).otherwise(0)).cast("long").alias("in_deployment"),
                                      F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("out_of_deployment"))


DEPLOYED_SYSTEM_READINGS_SQL = """
WITH o AS (SELECT DISTINCT ON (obs_id) * FROM observations)
SELECT s.system_id,
  CAST(sum(CASE WHEN s.deployed_from <= o.phenomenon_time AND (s.deployed_to IS NULL OR o.phenomenon_time < s.deployed_to) THEN 1 ELSE 0 END) AS BIGINT) AS in_deployment,
  CAST(sum(CASE WHEN s.deployed_from <= o.phenomenon_time AND (s.deployed_to IS NULL OR o.phenomenon_time < s.deployed_to) THEN 0 ELSE 1 END) AS BIGINT) AS out_of_deployment
FROM o JOIN datastreams d ON o.datastream_id = d.datastream_id JOIN systems s ON d.system_id = s.system_id
GROUP BY s.system_id
"""


def late_observation_report(spark: SparkSession, base: str) -> DataFrame:
    """How late readings arrive per datastream and arrival day."""
    obs = unique_copies(_t(spark, base, "observations"), ["obs_id", "datastream_id", "phenomenon_time", "result_time"])
    delay = (F.unix_micros("result_time") - F.unix_micros("phenomenon_time")).cast("double") / 1e6
    return obs.select("datastream_id", F.to_date("result_time").alias("day"), delay.alias("d")) \
        .groupBy("datastream_id", "day").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum(F.when(F.col("d") > 3600, 1).otherwise(0)).cast("long").alias("late"),
                                             F.max("d").alias("max_delay_s"))


LATE_OBSERVATION_REPORT_SQL = """
WITH o AS (SELECT DISTINCT ON (obs_id) *, (epoch_us(result_time) - epoch_us(phenomenon_time)) / 1e6 AS d FROM observations)
SELECT datastream_id, CAST(result_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
  CAST(sum(CASE WHEN d > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late, max(d) AS max_delay_s FROM o GROUP BY 1, 2
"""


def observation_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Activity sessions per datastream split by gaps over 30 minutes."""
    obs = unique_copies(_t(spark, base, "observations"), ["obs_id", "datastream_id", "phenomenon_time"])
    return TS.sessions(obs, "datastream_id", "phenomenon_time", 1800)


OBSERVATION_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT ON (obs_id) datastream_id, phenomenon_time AS t FROM observations),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t > lag(t) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
      FROM o WINDOW w AS (PARTITION BY datastream_id ORDER BY t)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY datastream_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT datastream_id, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end, count(*) AS n
FROM s GROUP BY datastream_id, sid
"""

STAR_LOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
STAR_HIGH = datetime(2025, 2, 8, tzinfo=timezone.utc)


def observation_star_join(spark: SparkSession, base: str) -> DataFrame:
    """Observations of systems inside a box during one week, with datastream and system."""
    obs = unique_copies(_t(spark, base, "observations").filter(
        (F.col("phenomenon_time") >= F.lit(STAR_LOW)) & (F.col("phenomenon_time") < F.lit(STAR_HIGH))),
        ["obs_id", "datastream_id", "phenomenon_time", "result_value"])
    ds = _t(spark, base, "datastreams").select("datastream_id", "system_id", "observed_property")
    sy = _t(spark, base, "systems").filter(F.col("lon").between(0, 30) & F.col("lat").between(35, 60)).select("system_id")
    dims = ds.join(sy, "system_id")
    return obs.join(dims, "datastream_id").select(
        "obs_id", "datastream_id", "system_id", "observed_property", "phenomenon_time", "result_value")


OBSERVATION_STAR_JOIN_SQL = """
SELECT DISTINCT ON (o.obs_id) o.obs_id, o.datastream_id, s.system_id, d.observed_property, o.phenomenon_time, o.result_value
FROM observations o JOIN datastreams d ON o.datastream_id = d.datastream_id JOIN systems s ON d.system_id = s.system_id
WHERE s.lon BETWEEN 0 AND 30 AND s.lat BETWEEN 35 AND 60
  AND o.phenomenon_time >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND o.phenomenon_time < TIMESTAMPTZ '2025-02-08 00:00:00+00'
"""

TRACK_LOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
TRACK_HIGH = datetime(2025, 2, 28, tzinfo=timezone.utc)
TRACK_BOX = (-100.0, -60.0, 100.0, 70.0)


def tracks_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Moving features with segments having a position in the window and box."""
    tr = _t(spark, base, "tracks")
    return tr.filter(TS.any_position_in(tr, TRACK_LOW, TRACK_HIGH, TRACK_BOX)) \
        .groupBy("mf_id").agg(F.count(F.lit(1)).alias("segments"))


TRACKS_IN_WINDOW_SQL = """
SELECT mf_id, count(*) AS segments FROM tracks
WHERE len(list_filter(range(1, least(len(datetimes), len(coordinates)) + 1), lambda i:
  datetimes[i] BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-02-28 00:00:00+00'
  AND coordinates[i][1] BETWEEN -100 AND 100 AND coordinates[i][2] BETWEEN -60 AND 70)) > 0
GROUP BY mf_id
"""


def trajectory_steps(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive point pairs of each track segment with distance, duration and speed."""
    s = TS.track_steps(_t(spark, base, "tracks"))
    return s.select("segment_id", "step", "t_start", "distance_m", "duration_s", "speed_mps")


STEPS_CTE = """st AS (
  SELECT segment_id, mf_id, i AS step, datetimes[i] AS t_start, datetimes[i + 1] AS t_end,
    2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(coordinates[i + 1][2] - coordinates[i][2]) / 2), 2)
      + cos(radians(coordinates[i][2])) * cos(radians(coordinates[i + 1][2]))
        * pow(sin(radians(coordinates[i + 1][1] - coordinates[i][1]) / 2), 2)))) AS distance_m,
    (epoch_us(datetimes[i + 1]) - epoch_us(datetimes[i])) / 1e6 AS duration_s
  FROM (SELECT *, unnest(range(1, least(len(datetimes), len(coordinates)))) AS i FROM tracks))"""

TRAJECTORY_STEPS_SQL = f"""
WITH {STEPS_CTE}
SELECT segment_id, CAST(step AS INT) AS step, t_start, distance_m, duration_s,
  CASE WHEN duration_s > 0 THEN distance_m / duration_s END AS speed_mps FROM st
"""


def daily_travel_distance(spark: SparkSession, base: str) -> DataFrame:
    """Distance travelled per moving feature and UTC day of each step's start."""
    s = TS.track_steps(_t(spark, base, "tracks"))
    return s.groupBy("mf_id", F.to_date("t_start").alias("day")).agg(
        F.sum("distance_m").alias("distance_m"), F.count(F.lit(1)).alias("steps"),
        F.min("t_start").alias("first_t"), F.max("t_end").alias("last_t"))


DAILY_TRAVEL_DISTANCE_SQL = f"""
WITH {STEPS_CTE}
SELECT mf_id, CAST(t_start AT TIME ZONE 'UTC' AS DATE) AS day, sum(distance_m) AS distance_m, count(*) AS steps,
  min(t_start) AS first_t, max(t_end) AS last_t FROM st GROUP BY 1, 2
"""
