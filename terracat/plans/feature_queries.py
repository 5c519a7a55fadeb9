"""Filter, listing, paging and search jobs over the features table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import geo
from terracat.functions import jsonprops as J
from terracat.operators import filters as FL
from terracat.operators import paging as P
from terracat.operators import search as S
from terracat.plans.sqlbits import FEATURES_CTE, jint, jnum, jstr, jtext
from terracat.session import prepare
from terracat.sources.tables import is_live, live, read_table


def _utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def _features(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "features")


# ------------------------------------------------------------ attribute filter
ATTRIBUTE_PREDICATE = {
    "op": "and", "args": [
        {"op": "or", "args": [
            {"op": "in", "args": [{"property": "landuse"}, ["forest", "meadow"]]},
            {"op": ">", "args": [{"property": "population"}, 1000]},
        ]},
        {"op": "not", "args": [{"op": "between", "args": [{"property": "height"}, 10, 20]}]},
        {"op": "not", "args": [{"op": "isNull", "args": [{"property": "name"}]}]},
    ],
}


def attribute_filter(spark: SparkSession, base: str) -> DataFrame:
    """Features matching a predicate tree over JSON properties (all rows, all versions)."""
    f = _features(spark, base)
    v = J.parse("properties")
    fields = {
        "landuse": J.string_value(v, "landuse"),
        "population": J.number_value(v, "population", "bigint"),
        "height": J.numeric_text(v, "height"),
        "name": J.text_value(v, "name"),
    }
    cols = f.select("feature_uid", *[c.alias(k) for k, c in fields.items()])
    pred = FL.compile_predicate(ATTRIBUTE_PREDICATE, lambda name: F.col(name))
    return cols.filter(pred).select("feature_uid", "landuse", "population", "height")


ATTRIBUTE_FILTER_SQL = f"""
WITH {FEATURES_CTE},
c AS (SELECT feature_uid, {jstr('pj', 'landuse')} AS landuse, {jint('pj', 'population')} AS population,
        CASE WHEN regexp_full_match({jstr('pj', 'height')}, '-?[0-9]+(\\.[0-9]+)?')
             THEN CAST({jstr('pj', 'height')} AS DOUBLE) END AS height,
        {jtext('pj', 'name')} AS name FROM fj)
SELECT feature_uid, landuse, population, height FROM c
WHERE (landuse IN ('forest', 'meadow') OR population > 1000)
  AND NOT (height BETWEEN 10 AND 20) AND name IS NOT NULL
"""


# ------------------------------------------------------------------ LIKE
def like_filter(spark: SparkSession, base: str) -> DataFrame:
    """Names matching any of three CQL2 LIKE patterns, with one flag per pattern."""
    f = _features(spark, base)
    name = J.text_value(J.parse("properties"), "name")
    c = f.select("feature_uid", name.alias("name")).filter(F.col("name").isNotNull())
    m1 = FL.cql_like(F.col("name"), "old%")
    m2 = FL.cql_like(F.col("name"), "%m.hle%", case_insensitive=True)
    m3 = ~FL.cql_like(F.col("name"), "%river%")
    return c.select("feature_uid", "name", m1.alias("m1"), m2.alias("m2"), m3.alias("m3")) \
        .filter(F.col("m1") | F.col("m2") | F.col("m3"))


LIKE_FILTER_SQL = f"""
WITH {FEATURES_CTE},
c AS (SELECT feature_uid, {jtext('pj', 'name')} AS name FROM fj),
m AS (SELECT feature_uid, name,
        regexp_full_match(name, 'old.*', 's') AS m1,
        regexp_full_match(lower(name), '.*m.hle.*', 's') AS m2,
        NOT regexp_full_match(name, '.*river.*', 's') AS m3
      FROM c WHERE name IS NOT NULL)
SELECT * FROM m WHERE m1 OR m2 OR m3
"""


# -------------------------------------------------------------- temporal
TEMPORAL_LOW = _utc(2024, 9, 1)
TEMPORAL_HIGH = _utc(2024, 12, 1)
TEMPORAL_COLUMNS = ["before", "after", "tequals", "disjoint", "toverlaps", "begins", "begunby", "during"]


def temporal_predicates(spark: SparkSession, base: str) -> DataFrame:
    """Eight CQL2 temporal predicates of each feature's datetime against a fixed interval."""
    f = _features(spark, base).filter(F.col("datetime").isNotNull())
    t = F.col("datetime")
    return f.select("feature_uid", *[
        FL.temporal_predicate(n, t, TEMPORAL_LOW, TEMPORAL_HIGH).alias(n) for n in TEMPORAL_COLUMNS])


TEMPORAL_PREDICATES_SQL = """
WITH p AS (SELECT TIMESTAMPTZ '2024-09-01 00:00:00+00' AS lo, TIMESTAMPTZ '2024-12-01 00:00:00+00' AS hi)
SELECT feature_uid, datetime < lo AS before, datetime > hi AS after, datetime = lo AS tequals,
  NOT (lo <= datetime AND datetime <= hi) AS disjoint, (lo <= datetime AND datetime <= hi) AS toverlaps,
  datetime = lo AS begins, datetime = hi AS begunby, (lo < datetime AND datetime < hi) AS during
FROM features, p WHERE datetime IS NOT NULL
"""


# -------------------------------------------------------------- validity
VALIDITY_INSTANT = _utc(2024, 10, 15, 12)


def validity_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Versions whose [valid_from, valid_to) contains the instant and not deleted by then."""
    f = _features(spark, base)
    t = F.lit(VALIDITY_INSTANT)
    cond = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))) & (
        F.col("deleted_at").isNull() | (F.col("deleted_at") > t))
    return f.filter(cond).select("feature_uid", "external_id", "valid_from", "valid_to")


VALIDITY_AS_OF_SQL = """
SELECT feature_uid, external_id, valid_from, valid_to FROM features
WHERE valid_from <= TIMESTAMPTZ '2024-10-15 12:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-10-15 12:00:00+00' < valid_to)
  AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2024-10-15 12:00:00+00')
"""

OVERLAP_A = _utc(2025, 1, 1)
OVERLAP_B = _utc(2025, 2, 1)


def validity_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Versions valid at any time in [a, b) with the overlap length in days."""
    f = _features(spark, base)
    return f.filter(FL.valid_overlaps(OVERLAP_A, OVERLAP_B) & F.col("valid_from").isNotNull()).select(
        "feature_uid", "external_id", FL.interval_overlap_days(OVERLAP_A, OVERLAP_B).alias("overlap_days"))


VALIDITY_OVERLAP_SQL = """
WITH p AS (SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS a, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS b)
SELECT feature_uid, external_id,
  (epoch_us(least(coalesce(valid_to, b), b)) - epoch_us(greatest(valid_from, a))) / 86400000000.0 AS overlap_days
FROM features, p WHERE valid_from < b AND (valid_to IS NULL OR valid_to > a)
"""


# ------------------------------------------------------------------ bbox
QUERY_BOX = [-20.0, 30.0, 40.0, 60.0]


def bbox_filter(spark: SparkSession, base: str, box=None) -> DataFrame:
    """Live features whose stored bbox intersects a validated query box."""
    minx, miny, maxx, maxy = geo.validate_bbox(QUERY_BOX if box is None else box)
    f = live(_features(spark, base))
    return f.filter(geo.bbox_intersects("bbox", minx, miny, maxx, maxy)).select("feature_uid", "collection_id")


BBOX_FILTER_SQL = """
SELECT feature_uid, collection_id FROM features
WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND bbox IS NOT NULL
  AND bbox.xmin <= 40.0 AND bbox.xmax >= -20.0 AND bbox.ymin <= 60.0 AND bbox.ymax >= 30.0
"""

QUERY_POLYGON = [(10.5, 45.8), (12.2, 45.9), (12.4, 47.1), (11.4, 47.4), (11.0, 46.6), (10.5, 45.8)]


def point_in_polygon_filter(spark: SparkSession, base: str) -> DataFrame:
    """Features whose (lon, lat) lies inside or on a query polygon."""
    f = _features(spark, base)
    xs, ys = [p[0] for p in QUERY_POLYGON], [p[1] for p in QUERY_POLYGON]
    pre = F.col("lon").between(min(xs), max(xs)) & F.col("lat").between(min(ys), max(ys))
    inside = geo.point_in_ring(F.col("lon"), F.col("lat"), geo.polygon_literal(QUERY_POLYGON))
    return f.filter(pre).filter(inside).select("feature_uid", "lon", "lat")


def distance_filter(spark: SparkSession, base: str) -> DataFrame:
    """Features within 25 km great-circle distance of (11.3, 46.5)."""
    f = _features(spark, base)
    pred, dist = FL.within_distance(F.col("lon"), F.col("lat"), 11.3, 46.5, 25_000.0)
    return f.filter(pred).select("feature_uid", dist.alias("distance_m"))


DISTANCE_FILTER_SQL = """
WITH d AS (SELECT feature_uid,
  2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(46.5 - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(46.5)) * pow(sin(radians(11.3 - lon) / 2), 2)))) AS distance_m
  FROM features WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT * FROM d WHERE distance_m <= 25000
"""


# ------------------------------------------------------------- JSON paths
def json_path_filter(spark: SparkSession, base: str) -> DataFrame:
    """Type-strict JSON path containment and numeric ranges on systems and datastreams."""
    prepare(spark)
    sv = J.parse("properties")
    systems = read_table(spark, base, "systems").filter(
        F.coalesce(J.string_value(sv, "operator") == "ops-b", F.lit(False))
        & F.coalesce(J.number_value(sv, "elevation_m") >= 1000, F.lit(False)))
    ds = read_table(spark, base, "datastreams").filter(
        F.coalesce(J.number_value(sv, "interval_s") == 3600, F.lit(False)))
    return systems.select(F.lit("systems").alias("source"), F.col("system_id").alias("id")).unionByName(
        ds.select(F.lit("datastreams").alias("source"), F.col("datastream_id").alias("id")))


JSON_PATH_FILTER_SQL = f"""
WITH s AS (SELECT system_id, CASE WHEN json_valid(properties) THEN properties::JSON END AS pj FROM systems),
d AS (SELECT datastream_id, CASE WHEN json_valid(properties) THEN properties::JSON END AS pj FROM datastreams)
SELECT 'systems' AS source, system_id AS id FROM s
WHERE {jstr('pj', 'operator')} = 'ops-b' AND {jnum('pj', 'elevation_m')} >= 1000
UNION ALL
SELECT 'datastreams', datastream_id FROM d WHERE {jnum('pj', 'interval_s')} = 3600
"""


# ---------------------------------------------------------- row access
ACCESS_POLICIES = [
    FL.AccessPolicy(scope="A", collection_id="parcels",
                    allow=[FL.Clause("landuse", "in", ["residential", "commercial"]),
                           FL.Clause("rank", "between", (50, 100))],
                    deny=[FL.Clause("tags", "in", ["draft"])]),
    FL.AccessPolicy(scope="B", collection_id="stations", allow_all=True,
                    deny=[FL.Clause("rank", "lte", 10)]),
]


def row_access_filter(spark: SparkSession, base: str) -> DataFrame:
    """Live rows visible under two collection scopes with allow and deny clauses."""
    f = live(_features(spark, base))
    v = J.parse("properties")
    tags = F.when(J.json_type(v, "tags").startswith("ARRAY"),
                  F.try_variant_get(v, "$.tags", "array<string>"))
    fields = {"landuse": (J.string_value(v, "landuse"), False), "rank": (F.col("rank"), False),
              "tags": (tags, True)}
    return FL.apply_access(f, ACCESS_POLICIES, lambda name: fields[name]).select("feature_uid", "scope")


# ---------------------------------------------------------- token match
def token_match_filter(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose name shares a whitespace token with the phrase 'Old Bridge'."""
    f = _features(spark, base)
    phrase = sorted({t for t in "Old Bridge".lower().split() if t})
    name = J.string_value(J.parse("properties"), "name")
    toks = S.tokens(name, r"(?U)\s+")
    matched = F.array_sort(F.array_intersect(F.array_distinct(toks), F.array(*[F.lit(t) for t in phrase])))
    return f.select("feature_uid", F.when(name.isNotNull(), matched).alias("matched")) \
        .filter(F.size("matched") > 0)


TOKEN_MATCH_FILTER_SQL = f"""
WITH {FEATURES_CTE},
t AS (SELECT feature_uid, list_distinct(string_split_regex(lower({jstr('pj', 'name')}), '\\s+')) AS toks FROM fj
      WHERE {jstr('pj', 'name')} IS NOT NULL)
SELECT feature_uid, list_sort(list_intersect(toks, ['bridge', 'old'])) AS matched FROM t
WHERE len(list_intersect(toks, ['bridge', 'old'])) > 0
"""


# ---------------------------------------------------------- time travel
TRAVEL_INSTANT = _utc(2025, 1, 15)


def time_travel_read(spark: SparkSession, base: str) -> DataFrame:
    """The table as of a past transaction time: latest stored version per item then."""
    f = _features(spark, base)
    t = F.lit(TRAVEL_INSTANT)
    present = f.filter((F.col("transaction_time") <= t) & (F.col("deleted_at").isNull() | (F.col("deleted_at") > t)))
    item = [F.col("catalog_id"), F.col("collection_id"), F.col("external_id"),
            F.when(F.col("external_id").isNull(), F.col("feature_uid")).alias("_solo")]
    best = present.groupBy(*item).agg(F.max(F.struct("transaction_time", "feature_uid")).alias("m"))
    return best.select(F.col("m.feature_uid").alias("feature_uid"), "catalog_id", "collection_id",
                       "external_id", F.col("m.transaction_time").alias("transaction_time"))


TIME_TRAVEL_READ_SQL = """
WITH p AS (SELECT * FROM features WHERE transaction_time <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
             AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2025-01-15 00:00:00+00')),
r AS (SELECT *, row_number() OVER (PARTITION BY catalog_id, collection_id, external_id,
        CASE WHEN external_id IS NULL THEN feature_uid END
        ORDER BY transaction_time DESC, feature_uid DESC) AS rn FROM p)
SELECT feature_uid, catalog_id, collection_id, external_id, transaction_time FROM r WHERE rn = 1
"""


# ----------------------------------------------------------------- listing
LISTING_BOX = (10.0, 45.5, 12.5, 47.5)
LISTING_LOW = _utc(2024, 6, 1)
LISTING_HIGH = _utc(2025, 3, 31, 23, 59, 59)


def feature_listing(spark: SparkSession, base: str) -> DataFrame:
    """One page of filtered, sorted features of city-parcels/parcels with the total match count."""
    f = _features(spark, base)
    landuse = J.string_value(J.parse("properties"), "landuse")
    q = f.filter(is_live() & (F.col("catalog_id") == "city-parcels") & (F.col("collection_id") == "parcels")
                 & geo.bbox_intersects("bbox", *LISTING_BOX)
                 & FL.datetime_in_interval(F.col("datetime"), F.col("start_datetime"), F.col("end_datetime"),
                                           LISTING_LOW, LISTING_HIGH)) \
        .select("feature_uid", "external_id", "datetime", landuse.alias("landuse")) \
        .filter(F.col("landuse") == "residential")
    page = P.offset_page(q, [F.col("datetime").desc_nulls_last(), F.col("feature_uid").asc()], 0, 100)
    return page.select("feature_uid", "external_id", "datetime", "landuse", "number_matched")


FEATURE_LISTING_SQL = f"""
WITH {FEATURES_CTE},
q AS (SELECT feature_uid, external_id, datetime, {jstr('pj', 'landuse')} AS landuse FROM fj
  WHERE is_live AND catalog_id = 'city-parcels' AND collection_id = 'parcels' AND bbox IS NOT NULL
    AND bbox.xmin <= 12.5 AND bbox.xmax >= 10.0 AND bbox.ymin <= 47.5 AND bbox.ymax >= 45.5
    AND ((datetime IS NOT NULL AND datetime BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00'
                                                AND TIMESTAMPTZ '2025-03-31 23:59:59+00')
      OR (datetime IS NULL AND (start_datetime IS NOT NULL OR end_datetime IS NOT NULL)
          AND (start_datetime IS NULL OR start_datetime <= TIMESTAMPTZ '2025-03-31 23:59:59+00')
          AND (end_datetime IS NULL OR end_datetime >= TIMESTAMPTZ '2024-06-01 00:00:00+00')))
    AND {jstr('pj', 'landuse')} = 'residential')
SELECT *, (SELECT count(*) FROM q) AS number_matched FROM q
ORDER BY datetime DESC NULLS LAST, feature_uid LIMIT 100
"""


def keyset_paging(spark: SparkSession, base: str) -> DataFrame:
    """Page and position of every live row when walking 500-row keyset pages."""
    f = live(_features(spark, base)).select("feature_uid", "transaction_time")
    idx = P.global_index(f, [F.col("transaction_time").asc(), F.col("feature_uid").asc()])
    return idx.select("feature_uid", (F.floor(F.col("_idx") / 500) + 1).cast("int").alias("page"),
                      (F.col("_idx") % 500 + 1).cast("int").alias("pos"))


KEYSET_PAGING_SQL = """
WITH r AS (SELECT feature_uid, row_number() OVER (ORDER BY transaction_time, feature_uid) - 1 AS i
           FROM features WHERE deleted_at IS NULL AND lifecycle_status IS NULL)
SELECT feature_uid, CAST(i // 500 + 1 AS INT) AS page, CAST(i % 500 + 1 AS INT) AS pos FROM r
"""


def offset_paging(spark: SparkSession, base: str) -> DataFrame:
    """Rows 201-250 of agri-fields by rank (nulls last) and id, with has_next and the total."""
    f = live(_features(spark, base)).filter(F.col("catalog_id") == "agri-fields").select("feature_uid", "rank")
    page = P.offset_page(f, [F.col("rank").asc_nulls_last(), F.col("feature_uid").asc()], 200, 50)
    return page.select("feature_uid", "rank", "has_next", "number_matched")


OFFSET_PAGING_SQL = """
WITH q AS (SELECT feature_uid, rank FROM features
           WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND catalog_id = 'agri-fields')
SELECT feature_uid, rank, (SELECT count(*) FROM q) > 250 AS has_next, (SELECT count(*) FROM q) AS number_matched
FROM q ORDER BY rank ASC NULLS LAST, feature_uid LIMIT 50 OFFSET 200
"""


# ------------------------------------------------------------------ search
def keyword_search(spark: SparkSession, base: str, q: str = "mühle") -> DataFrame:
    """Live rows whose id, any title or description contains q (case-insensitive); newest 50 + total."""
    f = live(_features(spark, base))
    desc = J.string_value(J.parse("properties"), "description")
    hit = (S.contains_ci(F.col("external_id"), q)
           | F.coalesce(F.exists(F.map_values("title"), lambda t: S.contains_ci(t, q)), F.lit(False))
           | S.contains_ci(desc, q))
    m = f.filter(hit).select("feature_uid", "transaction_time")
    top = m.orderBy(F.col("transaction_time").desc(), F.col("feature_uid").asc()).limit(50)
    return top.withColumn("total", P.total_count(m))


KEYWORD_SEARCH_SQL = f"""
WITH {FEATURES_CTE},
m AS (SELECT feature_uid, transaction_time FROM fj WHERE is_live AND (
        coalesce(contains(lower(external_id), 'mühle'), false)
     OR coalesce(len(list_filter(map_values(title), lambda t: contains(lower(t), 'mühle'))) > 0, false)
     OR coalesce(contains(lower({jstr('pj', 'description')}), 'mühle'), false)))
SELECT *, (SELECT count(*) FROM m) AS total FROM m ORDER BY transaction_time DESC, feature_uid LIMIT 50
"""


def fuzzy_weighted_search(spark: SparkSession, base: str, q: str = "mile bridg") -> DataFrame:
    """Top 100 live rows by typo-tolerant best-field score (id x3, title x2, name x1)."""
    f = live(_features(spark, base))
    qt = S.query_tokens(q)
    name = J.string_value(J.parse("properties"), "name")
    title_tokens = F.flatten(F.transform(F.coalesce(F.map_values("title"), F.array().cast("array<string>")),
                                         lambda t: S.tokens(t)))
    scores = [S.fuzzy_field_score(F.coalesce(S.tokens(F.col("external_id")), F.array().cast("array<string>")), qt, 3),
              S.fuzzy_field_score(title_tokens, qt, 2),
              S.fuzzy_field_score(F.coalesce(S.tokens(name), F.array().cast("array<string>")), qt, 1)]
    scored = f.select("feature_uid", F.greatest(*scores).alias("score")).filter(F.col("score") > 0)
    return scored.orderBy(F.col("score").desc(), F.col("feature_uid").asc()).limit(100)


def trigram_similarity(spark: SparkSession, base: str, q: str = "Muhle lake") -> DataFrame:
    """Ten system names most similar to q by trigram sets (similarity >= 0.3)."""
    prepare(spark)
    s = read_table(spark, base, "systems").filter(F.col("name").isNotNull())
    scored = s.select("system_id", "name", S.trigram_similarity(F.col("name"), q).alias("similarity"))
    return scored.filter(F.col("similarity") >= 0.3) \
        .orderBy(F.col("similarity").desc(), F.col("name").asc()).limit(10)


def localize_titles(spark: SparkSession, base: str, lang: str = "de") -> DataFrame:
    """Each feature's title in one language, falling back to English, then the first entry."""
    f = _features(spark, base)
    c = S.localize(F.col("title"), lang)
    return f.select("feature_uid", c["title"].alias("title"), c["lang"].alias("lang"))
