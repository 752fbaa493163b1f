"""Streaming jobs equal their batch jobs however the input is cut into files,
across a stop and restart from the checkpoint, and with re-delivered rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coop_analytics.operators.changes import apply_feed, key_floor
from coop_analytics.operators.inventory import reorder_report
from coop_analytics.operators.loads import harvest_load, harvest_quarantine
from coop_analytics.operators.prices import latest_prices
from coop_analytics.operators.productivity import field_productivity
from coop_analytics.operators.settlement import member_payments
from coop_analytics.sources.tables import Tables
from coop_analytics.streaming import audit_stream, intake, payment_stream
from coop_analytics.streaming.batches import read_batches
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _slices(df, col, parts):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    width = (hi - lo) // parts + 1
    return [df.where((F.col(col) >= lo + i * width) & (F.col(col) < lo + (i + 1) * width)) for i in range(parts)]


def _run(groups, src, start):
    """Write each group of slices as new files, then run the stream to completion."""
    for group in groups:
        for s in group:
            s.coalesce(1).write.mode("append").parquet(src)
        start().awaitTermination()


def test_audit_stream_equals_batch(spark, t, tmp_path):
    src = str(tmp_path / "in")
    paths = audit_stream.AuditStreamPaths(str(tmp_path / "out"))
    floor = key_floor(t.harvests, t.harvest_changes)
    parts = _slices(t.harvest_changes, "statement_id", 3)
    # The first slice arrives again with the last one: re-delivered rows count once.
    groups = [parts[:1], parts[1:] + parts[:1]]
    _run(groups, src, lambda: audit_stream.start_audit_stream(
        spark, src, t.harvests, t.farm_fields, t.crop_types, paths, id_floor=floor, max_files_per_trigger=1))
    fed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)
    assert_same_rows(rows_of(audit_stream.read_audit_log(spark, paths)), rows_of(fed.audit()))
    assert_same_rows(rows_of(audit_stream.read_quarantine(spark, paths)), rows_of(fed.quarantine()))
    snap = audit_stream.read_latest_snapshot(spark, paths, t.harvests)
    assert_same_rows(rows_of(snap), rows_of(fed.snapshot()))


def test_audit_stream_keeps_nothing_for_untouched_harvests(spark, t, tmp_path):
    src, paths = str(tmp_path / "in"), audit_stream.AuditStreamPaths(str(tmp_path / "out"))
    t.harvest_changes.limit(5).write.parquet(src)
    query = audit_stream.start_audit_stream(spark, src, t.harvests, t.farm_fields, t.crop_types, paths,
                                            id_floor=key_floor(t.harvests, t.harvest_changes))
    query.awaitTermination()
    kept = sum(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"])
    assert kept <= 5 < t.harvests.count()
    assert read_batches(spark, paths.outcomes, audit_stream.OUTCOMES).count() <= 5


def test_payment_stream_equals_settlement(spark, t, tmp_path):
    src = str(tmp_path / "in")
    paths = payment_stream.PaymentStreamPaths(str(tmp_path / "out"))
    floor = key_floor(t.harvests, t.harvest_changes)
    parts = _slices(t.harvest_changes, "statement_id", 2)

    def start():
        return payment_stream.start_payment_stream(
            spark, src, t.harvests, t.farm_fields, t.crop_types, t.commodity_prices, paths, floor, max_files_per_trigger=1)

    after = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types).snapshot()
    member = after.join(t.farm_fields, "field_id").groupBy("member_id").count().orderBy("count", "member_id").first()[0]
    own = after.join(t.farm_fields.where(F.col("member_id") == member), "field_id", "left_semi")
    last = t.harvest_changes.agg(F.max("statement_id")).first()[0]
    gone = own.select(F.lit(last + 1).alias("statement_id"), F.lit("DELETE").alias("op"), F.lit("clerk").alias("changed_by"),
                      F.lit("2026-01-01").cast("timestamp_ntz").alias("changed_at"), "harvest_id")
    gone = t.harvest_changes.limit(0).unionByName(gone, allowMissingColumns=True)
    _run([parts[:1], parts[1:] + parts[:1], [gone]], src, start)
    feed = t.harvest_changes.unionByName(gone)
    want = member_payments(apply_feed(t.harvests, feed, t.farm_fields, t.crop_types).snapshot(), t.farm_fields, t.commodity_prices)
    assert want.where(F.col("member_id") == member).isEmpty()
    assert_same_rows(rows_of(payment_stream.read_payments(spark, paths)), rows_of(want))


def test_harvest_intake_equals_load(spark, t, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    parts = _slices(t.harvests, "harvest_id", 4)
    # A repeat of an already loaded row arrives in a later batch.
    groups = [parts[:2], parts[2:] + [parts[0].limit(5)]]
    _run(groups, src, lambda: intake.start_harvest_intake(spark, src, t.farm_fields, t.crop_types, root,
                                                          max_files_per_trigger=1))
    want = harvest_load(t.harvests, t.farm_fields, t.crop_types).accepted
    assert_same_rows(rows_of(intake.read_intake(spark, root)), rows_of(want))
    q = intake.read_rejected(spark, root).select("harvest_id", "reasons")
    assert_same_rows(rows_of(q), rows_of(harvest_quarantine(t.harvests, t.farm_fields, t.crop_types)))


def test_field_productivity_stream(spark, t, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    parts = _slices(t.harvests, "harvest_id", 3)
    _run([parts[:1], parts[1:] + [parts[0]]], src,
         lambda: intake.start_field_productivity(spark, src, root, max_files_per_trigger=1))
    got = intake.field_productivity_view(spark, root, t.farm_fields, t.member_accounts, t.crop_types)
    want = field_productivity(t.farm_fields, t.member_accounts, t.crop_types, t.harvests)
    assert_same_rows(rows_of(got), rows_of(want))


def test_latest_prices_stream_out_of_order(spark, t, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    parts = _slices(t.commodity_prices, "price_id", 4)
    _run([parts[2:], parts[:2]], src, lambda: intake.start_latest_prices(spark, src, root, max_files_per_trigger=1))
    assert_same_rows(rows_of(intake.read_latest_prices(spark, root)), rows_of(latest_prices(t.commodity_prices)))


def test_reorder_alerts_once_each(spark, t, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    parts = _slices(t.fertilizer_stock, "stock_id", 3)
    _run([parts[:1], parts[1:] + parts[:1]], src,
         lambda: intake.start_reorder_alerts(spark, src, root, max_files_per_trigger=1))
    got = intake.read_alerts(spark, root)
    assert_same_rows(rows_of(got.select("stock_id", "product_name", "shortfall", "reorder_cost")),
                     rows_of(reorder_report(t.fertilizer_stock)))
