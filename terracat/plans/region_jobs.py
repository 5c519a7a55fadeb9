"""Jobs over administrative regions: code hierarchies, positional code arrays, and the
registry of mappings from table headers to boundary layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions.folding import folded
from terracat.session import prepare, run_folder
from terracat.sources.tables import read_table

#: Number texts a position may be written as.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Characters that make a header name a pattern, which mappings may not claim.
PATTERN_CHARACTERS = r"[.^$*+?{}\[\]\\|()]"
#: Columns of a layer that can hold the value a mapping refers to.
REGION_COLUMNS = ["code", "name", "parent_code"]


def _rows(spark: SparkSession, base: str, mappings: bool) -> DataFrame:
    prepare(spark)
    kind = F.col("region_prop").isNotNull() if mappings else F.col("region_prop").isNull()
    return read_table(spark, base, "regions").filter(kind & F.col("deleted_at").isNull())


def hierarchy_members(spark: SparkSession, base: str) -> DataFrame:
    """Members of every level of the code hierarchy with item counts and the level's extent.

    A level is the items below one parent code; its extent comes from the items that have
    a box, or is the whole world without such an item."""
    items = _rows(spark, base, mappings=False)
    members = items.filter(F.col("code").isNotNull()).groupBy("collection_id", "parent_code", "code") \
        .agg(F.count(F.lit(1)).alias("item_count"))
    b = F.col("bbox")
    levels = items.filter(b.isNotNull()).groupBy(F.col("collection_id").alias("_c"), F.col("parent_code").alias("_p")).agg(
        F.min(b["xmin"]).alias("xmin"), F.min(b["ymin"]).alias("ymin"), F.max(b["xmax"]).alias("xmax"), F.max(b["ymax"]).alias("ymax"),
        F.coalesce(F.min("datetime"), F.min("start_datetime")).alias("t_start"),
        F.coalesce(F.max("datetime"), F.max("end_datetime")).alias("t_end"), F.lit(True).alias("_boxed"))
    joined = members.join(levels, (F.col("collection_id") == F.col("_c")) & F.col("parent_code").eqNullSafe(F.col("_p")), "left")
    world = {"xmin": -180.0, "ymin": -90.0, "xmax": 180.0, "ymax": 90.0}
    return joined.select("collection_id", "parent_code", "code", "item_count",
                         *[F.when(F.col("_boxed"), F.col(c)).otherwise(F.lit(v)).alias(c) for c, v in world.items()],
                         "t_start", "t_end")


HIERARCHY_MEMBERS_SQL = """
WITH i AS (SELECT * FROM regions WHERE region_prop IS NULL AND deleted_at IS NULL),
l AS (SELECT collection_id, parent_code, min(bbox.xmin) x0, min(bbox.ymin) y0, max(bbox.xmax) x1, max(bbox.ymax) y1,
        coalesce(min(datetime), min(start_datetime)) t0, coalesce(max(datetime), max(end_datetime)) t1
      FROM i WHERE bbox IS NOT NULL GROUP BY 1, 2)
SELECT i.collection_id, i.parent_code, i.code, count(*) AS item_count, coalesce(any_value(x0), -180) AS xmin,
  coalesce(any_value(y0), -90) AS ymin, coalesce(any_value(x1), 180) AS xmax, coalesce(any_value(y1), 90) AS ymax,
  any_value(t0) AS t_start, any_value(t1) AS t_end
FROM i LEFT JOIN l ON i.collection_id = l.collection_id AND i.parent_code IS NOT DISTINCT FROM l.parent_code
WHERE i.code IS NOT NULL GROUP BY i.collection_id, i.parent_code, i.code
"""

POSITIONS_PER_BLOCK = 10_000


def is_whole(number: Column) -> Column:
    """Whether a decimal number written as text, with or without an exponent, is a whole one. It is
    judged by its digits, so no fraction is too small to count."""
    parts = [F.regexp_extract(number, r"^[+-]?([0-9]*)\.?([0-9]*?)0*(?:[eE]([+-]?[0-9]+))?$", i) for i in (1, 2, 3)]
    exponent = F.coalesce(F.nullif(parts[2], F.lit("")).try_cast("long"), F.lit(0))
    zeros = F.length(parts[0]) - F.length(F.rtrim(parts[0], F.lit("0")))
    decimals = F.when(parts[1] != "", F.length(parts[1])).otherwise(-zeros)
    return ~F.concat(parts[0], parts[1]).rlike("[1-9]") | (decimals <= exponent)


def positional_index(spark: SparkSession, base: str) -> DataFrame:
    """Each layer's region codes by position, from 0 to its greatest one without gaps.

    The position is the unit number when it reads as a whole number of at least 0; of
    several items at one position the newest row counts, and a free one has the empty text."""
    units = _rows(spark, base, mappings=False).filter(F.col("code").isNotNull() & F.col("unit_no").rlike(DECIMAL_TEXT))
    text = F.regexp_replace("unit_no", r"\s", "")
    placed = units.filter(is_whole(text)).select("collection_id", "region_row_id", "code", text.try_cast("decimal(38,18)").alias("_n")) \
        .filter(F.col("_n") >= 0)
    found = placed.groupBy("collection_id", F.col("_n").cast("long").alias("idx")).agg(F.max_by("code", "region_row_id").alias("_v"))
    # Positions are made block by block, so that no row ever holds a whole layer.
    block = F.lit(POSITIONS_PER_BLOCK)
    blocks = found.groupBy("collection_id").agg(F.max("idx").alias("_last")) \
        .select("collection_id", "_last", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_last") / block))).alias("_b"))
    every = blocks.select("collection_id", F.explode(F.sequence(
        F.col("_b") * block, F.least(F.col("_last"), (F.col("_b") + 1) * block - 1))).alias("idx"))
    return every.join(found, ["collection_id", "idx"], "left").select("collection_id", "idx", F.coalesce("_v", F.lit("")).alias("value"))


def _first_of_each(names: Column, folds: Column) -> Column:
    """array<struct<name, fold, i>>: of the names with equal folds only the first, in order."""
    listed = F.transform(F.arrays_zip(names.alias("name"), folds.alias("fold")),
                         lambda e, i: F.struct(e["name"].alias("name"), e["fold"].alias("fold"), i.alias("i")))
    return F.filter(listed, lambda e: F.array_position(folds, e["fold"]) == e["i"] + 1)


def _claims(mappings: DataFrame) -> DataFrame:
    """``mappings`` with ``claims``: the property name, then the aliases that are not null."""
    aliases = F.coalesce(F.filter("aliases", lambda a: a.isNotNull()), F.array().cast("array<string>"))
    return mappings.withColumn("claims", F.concat(F.array("region_prop"), aliases))


def alias_conflicts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The header names each mapping claims, compared by full case folding, and whether
    another mapping claims the same one. Mappings that claim a pattern are refused: they are
    written to ``refused`` with the offending claims and claim nothing."""
    m = _claims(_rows(spark, base, mappings=True)).select(F.col("region_row_id").alias("mapping_id"), "region_prop", "claims")
    m = m.withColumn("_bad", F.filter("claims", lambda c: c.rlike(PATTERN_CHARACTERS)))
    m.filter(F.size("_bad") > 0).select("mapping_id", "region_prop", F.explode("_bad").alias("claim")) \
        .write.parquet(f"{out or run_folder(spark, 'alias_conflicts')}/refused")
    kept = m.filter(F.size("_bad") == 0).withColumn("_folds", folded(F.col("claims")))
    claims = kept.select("mapping_id", "region_prop", F.explode(_first_of_each(F.col("claims"), F.col("_folds"))).alias("c")) \
        .select("mapping_id", F.col("c.fold").alias("claim_ci"), F.col("c.name").alias("claim"),
                F.when(F.col("c.i") == 0, "primary").otherwise("alias").alias("role"), F.col("region_prop").alias("primary_name"))
    shared = claims.groupBy("claim_ci").agg((F.count(F.lit(1)) > 1).alias("conflict"))
    return claims.join(shared, "claim_ci").select("mapping_id", "claim_ci", "claim", "role", "primary_name", "conflict")


def region_mapping_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every mapping with its aliases and the reasons why its layer can't serve it: units
    without a number, no usable region at all, or regions that several units share."""
    m = _claims(_rows(spark, base, mappings=True)).withColumn("_folds", folded(F.col("claims")))
    aliases = F.array_sort(F.transform(F.filter(_first_of_each(F.col("claims"), F.col("_folds")), lambda e: e["i"] > 0),
                                       lambda e: e["name"]))
    m = m.select(F.col("region_row_id").alias("mapping_id"), "region_prop", aliases.alias("aliases"), "collection_id", "region_column")
    units = _rows(spark, base, mappings=False)
    values = units.select("collection_id", "unit_no", "region_row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("region_column"), F.col(c).alias("value")) for c in REGION_COLUMNS])).alias("v")) \
        .select("collection_id", "unit_no", "region_row_id", "v.*")
    newest = values.filter(F.col("value").isNotNull() & F.col("unit_no").isNotNull()) \
        .groupBy("collection_id", "region_column", "unit_no").agg(F.max_by("value", "region_row_id").alias("value"))
    features = newest.groupBy("collection_id", "region_column").agg(
        F.count(F.lit(1)).alias("feature_count"), F.countDistinct("value").alias("distinct_region_count"))
    loose = values.groupBy("collection_id", "region_column").agg(F.count_if(F.col("unit_no").isNull()).alias("null_unit_count"))
    counts = ["feature_count", "distinct_region_count", "null_unit_count"]
    j = m.join(features, ["collection_id", "region_column"], "left").join(loose, ["collection_id", "region_column"], "left") \
        .fillna(0, counts)
    reasons = F.array(F.when(F.col("null_unit_count") > 0, "null_unit"), F.when(F.col("feature_count") == 0, "no_features"),
                      F.when(F.col("distinct_region_count") < F.col("feature_count"), "region_not_unique"))
    return j.select("mapping_id", "region_prop", "aliases", *counts, F.array_compact(reasons).alias("reasons"))
