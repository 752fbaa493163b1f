"""Physical plans stay on the JVM, avoid all-pairs joins and prune their scans."""

from __future__ import annotations

import pytest

from coop_analytics.plans import batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = ["member_payments", "field_productivity", "settlement_by_crop", "member_crop_yield",
        "optimal_rotation_lookup", "rotation_by_rules", "year_end_prices", "latest_prices", "check_foreign_keys",
        "constraint_report", "validate_generated", "reconcile_rows", "harvest_quarantine", "convert_units"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation_or_cartesian_product(spark, sf001, name):
    df = getattr(batch, f"{name}_job")(spark, sf001)
    text = plan_text(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert banned not in text, f"{name} plan uses {banned}"


def test_settlement_reads_harvests_once_with_pruned_columns(spark, sf001):
    df = batch.member_payments_job(spark, sf001)
    from coop_analytics.operators import settlement
    from coop_analytics.sources.tables import Tables

    t = Tables(spark, sf001)
    pay = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    text = pay._jdf.queryExecution().executedPlan().toString()
    assert text.count("harvests.parquet") == 1
    assert "moisture_content" not in text.split("harvests.parquet")[1].split("\n")[0]
    assert df.count() > 0


def test_date_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from coop_analytics.sources.tables import Tables

    t = Tables(spark, sf001)
    df = t.harvests.where((F.col("harvest_date") >= F.lit("2020-01-01").cast("date"))).select("harvest_id")
    assert "GreaterThanOrEqual(harvest_date" in plan_text(df)
