"""Jobs that rewrite tables or split outputs: the written files agree with the rows returned."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from terracat.plans import feature_versions, outbox_jobs
from terracat.sources.tables import read_table


def _out():
    return tempfile.mkdtemp(prefix="terracat-rewrite-") + "/o"


def test_dead_letter_requeue_rewrites_the_outbox(spark, sf_dir):
    out = _out()
    chosen = {r.event_id for r in outbox_jobs.dead_letter_requeue(spark, sf_dir, out).collect()}
    new = spark.read.parquet(f"{out}/work_events")
    rows = new.filter(F.col("event_id").isin(*chosen)).collect() if chosen else []
    assert len(rows) == len(chosen)
    assert all(r.status == "PENDING" and r.retry_count == 0 and r.processed_at is None for r in rows)
    old = read_table(spark, sf_dir, "work_events")
    assert old.filter(~F.col("event_id").isin(*chosen)).count() == new.filter(~F.col("event_id").isin(*chosen)).count()


def test_retry_routing_writes_two_outputs(spark, sf_dir):
    out = _out()
    routed = {r.event_id: r.route for r in outbox_jobs.retry_routing(spark, sf_dir, out).collect()}
    dead = {r.event_id for r in spark.read.parquet(f"{out}/dead_letter").collect()}
    pending = {r.event_id for r in spark.read.parquet(f"{out}/pending").collect()}
    assert dead == {k for k, v in routed.items() if v == "dead_letter"}
    assert pending == {k for k, v in routed.items() if v == "pending"}
    assert not dead & pending


def test_history_holds_documents_of_closed_and_new_versions(spark, sf_dir):
    out = _out()
    touched = feature_versions.new_version_writes(spark, sf_dir, out).collect()
    history = spark.read.parquet(f"{out}/history")
    new = history.filter(F.col("feature_uid").startswith("write-"))
    writes = {f"write-{w.write_id}": w.properties for w in read_table(spark, sf_dir, "feature_writes").collect()}
    assert {r.feature_uid: r.properties for r in new.collect()}.items() <= writes.items()
    assert new.count() == sum(r.versions_added for r in touched)
    assert new.filter(F.col("valid_to").isNull()).count() == len(touched)
    closed = history.filter(~F.col("feature_uid").startswith("write-"))
    assert closed.count() == sum(r.closed_existing for r in touched)
    assert closed.filter(F.col("valid_to").isNull()).count() == 0
