"""Long outlines, odd grades, repeated keys within a statement, and late stock alerts, on made-up rows."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coop_analytics.functions.grades import grade_value
from coop_analytics.operators import settlement
from coop_analytics.operators.changes import apply_feed, compact_audit, replay_audit
from coop_analytics.plans import batch, sql_catalog
from coop_analytics.session import new_output_path
from coop_analytics.sources.tables import Tables
from coop_analytics.streaming import intake
from tests.conftest import assert_same_rows, rows_of


def test_grade_with_line_feed_is_no_number(spark):
    rows = spark.createDataFrame([("85\n",), (" 85 ",)], "g string").select(grade_value(F.col("g")).alias("v")).collect()
    assert [r.v for r in rows] == [None, Decimal("85.00")]


@pytest.mark.parametrize("ascending", [True, False])
def test_replay_equals_snapshot_in_any_log_order(spark, odd, ascending):
    t = Tables(spark, odd)
    feed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)
    log = feed.audit(log_deletes=True)
    log = log.orderBy(F.col("new_value").asc() if ascending else F.col("new_value").desc())
    assert_same_rows(rows_of(replay_audit(t.harvests, log)), rows_of(feed.snapshot()))
    if ascending:
        middle = batch.middle_statement(spark, odd)
        pruned = compact_audit(log, middle)
        assert pruned.count() < log.count()
        assert_same_rows(rows_of(replay_audit(t.harvests, pruned)), rows_of(feed.snapshot()))


def test_item_that_falls_later_raises_one_alert(spark):
    root = new_output_path(spark, "alerts-test")
    stock = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "fertilizer_stock.parquet")).limit(1)
    stock = stock.withColumn("reorder_level", F.lit("10").cast("decimal(12,2)"))
    for quantity in (50, 0, 0):
        stock.withColumn("quantity_on_hand", F.lit(quantity).cast("decimal(12,2)")).write.mode("append").parquet(f"{root}/in")
        intake.start_reorder_alerts(spark, f"{root}/in", f"{root}/out").awaitTermination()
    assert intake.read_alerts(spark, f"{root}/out").count() == 1


def test_payment_function_fails_on_a_bad_grade(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    bad = settlement.bad_grades(t.harvests, t.farm_fields).where("settlement_year IS NOT NULL").first()
    sql_catalog.register(spark, folder)
    with pytest.raises(Exception, match="not numeric"):
        spark.sql(f"SELECT * FROM member_payment_for({bad.member_id}, {bad.settlement_year})").collect()


def test_history_holds_the_member_s_payments(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    member = t.farm_fields.agg(F.min("member_id")).first()[0]
    every = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    assert_same_rows(rows_of(batch.member_payment_history_job(spark, folder)), rows_of(every.where(F.col("member_id") == member)))


def test_adjustments_by_hand(spark):
    kinds = "member_id long, settlement_year int, total_payment decimal(19,4)"
    old = spark.createDataFrame([(1, 2020, Decimal(10)), (2, 2020, None), (3, 2020, Decimal(5)), (4, 2020, None)], kinds)
    new = spark.createDataFrame([(1, 2020, Decimal(7)), (2, 2020, Decimal(4)), (3, 2020, Decimal(5)), (5, 2021, None)], kinds)
    rows = settlement.settlement_adjustments(old, new).collect()
    assert {(r.member_id, r.adjustment) for r in rows} == {(1, Decimal(-3)), (2, Decimal(4))}
