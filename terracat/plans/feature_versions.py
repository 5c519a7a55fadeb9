"""Version jobs: latest version, validity closing, type-2 history writes and
merge-patch updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracat.functions import jsonprops as J
from terracat.operators import merge_patch as MP
from terracat.operators import versions as V
from terracat.session import prepare, run_folder
from terracat.sources.tables import live, read_table, unique_copies

ITEM = ["catalog_id", "collection_id", "external_id"]


def _tables(spark: SparkSession, base: str):
    prepare(spark)
    return read_table(spark, base, "features"), read_table(spark, base, "feature_writes")


def latest_version_per_item(spark: SparkSession, base: str) -> DataFrame:
    """One row per item: greatest valid_from, then transaction_time, then feature_uid."""
    f = _tables(spark, base)[0].filter(F.col("external_id").isNotNull())
    out = V.latest_per_key(f, ITEM, ["valid_from", "transaction_time", "feature_uid"], ["deleted_at"])
    return out.select(*ITEM, "feature_uid", "valid_from", F.col("deleted_at").isNotNull().alias("deleted"))


LATEST_VERSION_PER_ITEM_SQL = """
SELECT catalog_id, collection_id, external_id, feature_uid, valid_from, deleted_at IS NOT NULL AS deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY catalog_id, collection_id, external_id
                               ORDER BY valid_from DESC, transaction_time DESC, feature_uid DESC) AS rn
  FROM features WHERE external_id IS NOT NULL) WHERE rn = 1
"""


def version_closing(spark: SparkSession, base: str) -> DataFrame:
    """Each version's valid_to set to the next version's valid_from within its item."""
    f = _tables(spark, base)[0].select("feature_uid", *ITEM, "valid_from", "valid_to", "transaction_time")
    out = V.close_versions(f, ITEM, ["valid_from", "transaction_time", "feature_uid"])
    return out.select("feature_uid", "valid_from", "valid_to", "changed")


VERSION_CLOSING_SQL = """
WITH k AS (SELECT feature_uid, valid_from, valid_to,
  coalesce(lead(valid_from) OVER (PARTITION BY catalog_id, collection_id, external_id
                                  ORDER BY valid_from, transaction_time, feature_uid), valid_to) AS nv
  FROM features WHERE external_id IS NOT NULL)
SELECT feature_uid, valid_from, nv AS valid_to, nv IS DISTINCT FROM valid_to AS changed FROM k
UNION ALL
SELECT feature_uid, valid_from, valid_to, false FROM features WHERE external_id IS NULL
"""


def new_version_writes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Upserts applied as type-2 history: close the open version, add a new one per write.

    The history table holds whole rows: the closed stored versions as they were but for
    valid_to, and the new ones with the document and position of their write."""
    feats, writes = _tables(spark, base)
    ups = unique_copies(writes).filter((F.col("op") == "upsert") & F.col("external_id").isNotNull())
    current = V.latest_per_key(live(feats).filter(F.col("valid_to").isNull() & F.col("external_id").isNotNull()),
                               ITEM, ["valid_from", "feature_uid"], [])
    added, closed = V.new_versions(current, ups, ITEM, F.coalesce("valid_from", "received_at"))
    new_rows = added.select(F.concat(F.lit("write-"), F.col("write_id").cast("string")).alias("feature_uid"), *ITEM,
                            "properties", "lon", "lat", "valid_from", "valid_to", F.col("received_at").alias("transaction_time"))
    closed_rows = feats.drop("valid_to").join(closed.select("feature_uid", "valid_to"), "feature_uid")
    target = out or run_folder(spark, "new_version_writes")
    closed_rows.unionByName(new_rows, allowMissingColumns=True).write.mode("overwrite").parquet(f"{target}/history")
    summary = ups.groupBy(*ITEM).agg(
        F.count(F.lit(1)).cast("int").alias("versions_added"),
        F.max(F.struct("write_id", F.coalesce("valid_from", "received_at").alias("t"))).alias("_last"))
    touched = summary.join(current.select(*ITEM, F.lit(True).alias("_c")), ITEM, "left")
    return touched.select(*ITEM, "versions_added", F.coalesce("_c", F.lit(False)).alias("closed_existing"),
                          F.col("_last.t").alias("last_valid_from"))


NEW_VERSION_WRITES_SQL = """
WITH w AS (SELECT DISTINCT ON (write_id) * FROM feature_writes WHERE op = 'upsert' AND external_id IS NOT NULL),
cur AS (SELECT DISTINCT catalog_id, collection_id, external_id FROM features
        WHERE deleted_at IS NULL AND lifecycle_status IS NULL AND valid_to IS NULL AND external_id IS NOT NULL)
SELECT w.catalog_id, w.collection_id, w.external_id, CAST(count(*) AS INT) AS versions_added,
  bool_or(cur.external_id IS NOT NULL) AS closed_existing,
  arg_max(coalesce(w.valid_from, w.received_at), w.write_id) AS last_valid_from
FROM w LEFT JOIN cur USING (catalog_id, collection_id, external_id)
GROUP BY w.catalog_id, w.collection_id, w.external_id
"""


def merge_patch_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Patch writes merged (RFC 7396, write order) into each item's current properties."""
    feats, writes = _tables(spark, base)
    patches = unique_copies(writes).filter((F.col("op") == "patch") & F.col("external_id").isNotNull()) \
        .select(*ITEM, "write_id", F.col("properties").alias("patch"))
    target = V.latest_per_key(live(feats).filter(F.col("external_id").isNotNull()), ITEM,
                              ["valid_from", "feature_uid"], ["properties"])
    target = target.select(*ITEM, "feature_uid", F.col("properties").alias("doc"))
    patches = patches.join(target.select(*ITEM), ITEM, "left_semi")
    counts = patches.groupBy(*ITEM).agg(F.count(F.lit(1)).cast("int").alias("patches"))
    lu = MP.member_after_patches(target, patches, ITEM, "landuse").withColumnRenamed("value", "_lu")
    ht = MP.member_after_patches(target, patches, ITEM, "height").withColumnRenamed("value", "_ht")
    out = target.join(counts, ITEM).join(lu, ITEM, "left").join(ht, ITEM, "left")
    return out.select("feature_uid", MP.json_text_to_output(F.col("_lu")).alias("landuse"),
                      MP.json_text_to_output(F.col("_ht")).alias("height"), "patches")
