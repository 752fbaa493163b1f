"""Business results on the hand-made cooperative, against hand-computed values."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators import changes, inventory, productivity, settlement, validation
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def by_key(df, key="field_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_yields(spark, t):
    got = {r.harvest_id: r.y for r in t["harvests"].select(
        "harvest_id", yield_bushels(F.col("quantity"), F.col("unit_type")).alias("y")).collect()}
    assert got == {1: D("1000.00"), 2: D("367.44"), 3: D("500.00"), 4: D("8.34"), 5: D("36.74"),
                   6: D("73.49"), 7: D("7.00")}


def test_yield_edges(spark):
    df = spark.sql("SELECT CAST(q AS DECIMAL(12,2)) q, u FROM VALUES (-5.00, 'hundredweight'), (0.10, 'kilograms'), "
                   "(3.00, ' tonnes'), (3.00, 'tonnes '), (3.00, 'BUSHELS   '), (3.00, NULL) AS v(q, u)")
    got = [r.y for r in df.select(yield_bushels(F.col("q"), F.col("u")).alias("y")).collect()]
    assert got == [D("-8.34"), D("0.00"), D("3.00"), D("3.00"), D("3.00"), D("3.00")]


def test_yield_overflow_fails(spark):
    df = spark.sql("SELECT CAST(9999999999.99 AS DECIMAL(12,2)) q, 'tonnes' u")
    with pytest.raises(Exception):
        df.select(yield_bushels(F.col("q"), F.col("u"))).collect()


def test_field_productivity(t):
    rep = by_key(productivity.field_productivity(t["farm_fields"], t["member_accounts"], t["crop_types"],
                                                 t["harvests"]))
    assert rep[1]["total_yield"] == D("1367.44") and rep[1]["yield_per_acre"] == D("13.674400")
    assert rep[1]["harvest_count"] == 2 and rep[1]["last_harvest_date"] == date(2024, 9, 20)
    assert rep[1]["member_name"] == "John Smith" and rep[1]["current_crop"] == "Corn"
    assert rep[2]["yield_per_acre"] == D("12.500000")
    assert rep[3]["yield_per_acre"] == D("15.026666")
    assert rep[4]["total_yield"] is None and rep[4]["harvest_count"] == 0 and rep[4]["current_crop"] is None
    assert rep[5]["total_yield"] == D("80.49") and rep[5]["yield_per_acre"] == D("8.049000")


def test_zero_acreage_gives_null(spark, t):
    fields = t["farm_fields"].withColumn("acreage", F.lit(D("0.00")).cast("decimal(10,2)"))
    rep = by_key(productivity.field_productivity(fields, t["member_accounts"], t["crop_types"], t["harvests"]))
    assert rep[1]["yield_per_acre"] is None


def test_member_payments(t):
    pay = {(r.member_id, r.settlement_year): r for r in settlement.member_payments(
        t["harvests"], t["farm_fields"], t["commodity_prices"]).collect()}
    assert set(pay) == {(1, 2023), (1, 2024), (2, 2024), (3, 2024)}
    r = pay[(1, 2023)]
    assert (r.total_yield, r.average_grade, r.quality_multiplier, r.crop_type_id, r.price_per_bushel,
            r.total_payment) == (D("1000.00"), D("92.00"), D("1.150"), 1, D("4.7000"), D("5405.0000"))
    r = pay[(1, 2024)]
    assert (r.total_yield, r.average_grade, r.quality_multiplier, r.crop_type_id, r.total_payment) == (
        D("867.44"), D("90.00"), D("1.150"), 1, D("4489.0020"))
    r = pay[(2, 2024)]
    assert (r.total_yield, r.average_grade, r.quality_multiplier, r.crop_type_id, r.price_per_bushel,
            r.total_payment) == (D("45.08"), D("80.00"), D("1.100"), 3, None, None)
    r = pay[(3, 2024)]
    assert (r.average_grade, r.quality_multiplier, r.price_per_bushel, r.total_payment) == (
        D("69.99"), D("1.000"), D("3.6000"), D("289.7640"))


def test_payment_lookup_without_harvests(t):
    rows = settlement.member_payment_lookup(t["harvests"], t["farm_fields"], t["commodity_prices"], 2, 2023
                                            ).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.member_id, r.settlement_year, r.total_yield, r.quality_multiplier, r.crop_type_id,
            r.total_payment) == (2, 2023, None, D("1.000"), 3, None)


def test_payment_lookup_equals_bulk_row(t):
    rows = settlement.member_payment_lookup(t["harvests"], t["farm_fields"], t["commodity_prices"], 1, 2024
                                            ).collect()
    bulk = settlement.member_payments(t["harvests"], t["farm_fields"], t["commodity_prices"]).where(
        "member_id = 1 AND settlement_year = 2024").collect()
    assert rows == bulk


def test_payment_lookup_fails_on_bad_grade_of_its_member_only(spark, t):
    bad = t["harvests"].withColumn("grade_code", F.when(F.col("harvest_id") == 4, "A").otherwise(
        F.col("grade_code")))
    with pytest.raises(Exception):
        settlement.member_payment_lookup(bad, t["farm_fields"], t["commodity_prices"], 2, 2024).collect()
    ok = settlement.member_payment_lookup(bad, t["farm_fields"], t["commodity_prices"], 1, 2024).collect()
    assert ok[0].total_payment == D("4489.0020")
    bulk = {r.member_id: r for r in settlement.member_payments(bad, t["farm_fields"], t["commodity_prices"]
                                                                ).where("settlement_year = 2024").collect()}
    assert bulk[2].average_grade is None and bulk[2].quality_multiplier == D("1.000")


def test_dominant_crop_tie_goes_to_lower_id(spark, t):
    h = spark.createDataFrame([golden.harvest(1, 1, 3, date(2024, 1, 1), "10.00", "bushels", "80"),
                               golden.harvest(2, 1, 2, date(2024, 1, 2), "10.00", "bushels", "80")],
                              t["harvests"].schema)
    dom = settlement.dominant_crop(h, t["farm_fields"]).collect()
    assert [(r.member_id, r.crop_type_id, r.total_yield) for r in dom] == [(1, 2, D("10.00"))]


def test_reorder_report(t):
    rep = {r.stock_id: (r.shortfall, r.reorder_cost) for r in inventory.reorder_report(t["fertilizer_stock"]
                                                                                      ).collect()}
    assert rep == {1: (D("5.00"), D("62.5000")), 2: (D("3.00"), D("9.9999")), 4: (D("0.00"), D("0.0000"))}


def test_validate_generated(t):
    rows = {r.harvest_id: r.validation_status for r in validation.validate_generated(t["harvests"]).collect()}
    assert set(rows.values()) == {"PASS"}
    raw = {r.harvest_id: r.validation_status for r in
           validation.validate_generated(t["harvests"], unrounded=True).collect()}
    assert raw == {1: "PASS", 2: "FAIL", 3: "PASS", 4: "FAIL", 5: "FAIL", 6: "FAIL", 7: "PASS"}


def _images(s):
    return None if s is None else json.loads(s)[0]


def test_audit_log(t):
    fed = changes.apply_feed(t["harvests"], t["harvest_changes"], t["farm_fields"], t["crop_types"])
    log = {r.statement_id: r for r in fed.audit().collect()}
    assert set(log) == {1, 2, 3}
    assert log[1].change_type == "INSERT" and log[1].old_value is None and _images(log[1].new_value)["harvest_id"] == 8
    assert _images(log[2].old_value)["yield_bushels"] == 367.44
    assert _images(log[2].new_value)["yield_bushels"] == 3674.37
    assert _images(log[3].old_value) == _images(log[3].new_value)
    assert "grade_code" not in _images(log[3].new_value)
    full = {r.statement_id: r for r in fed.audit(log_deletes=True).collect()}
    assert full[4].change_type == "DELETE" and full[4].new_value is None
    assert _images(full[4].old_value)["harvest_id"] == 7
    snap = {r.harvest_id for r in fed.snapshot().collect()}
    assert snap == {1, 2, 3, 4, 5, 6, 8}


def test_replaying_the_audit_log_rebuilds_the_table(t):
    fed = changes.apply_feed(t["harvests"], t["harvest_changes"], t["farm_fields"], t["crop_types"])
    rebuilt = changes.replay_audit(t["harvests"], fed.audit(log_deletes=True))
    assert sorted(rebuilt.collect()) == sorted(fed.snapshot().collect())
