"""Constraint checks, loads, migration and reconciliation find planted faults
and report nothing on clean data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from coop_analytics.operators import loads, migration, productivity, validation
from coop_analytics.schema import DOMAIN_TABLES
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def domain(t, **replace):
    out = {s.name: t[s.name] for s in DOMAIN_TABLES}
    out.update(replace)
    return out


def test_clean_fixture_has_no_violations(t):
    assert validation.check_foreign_keys(domain(t)).count() == 0
    assert validation.check_unique(domain(t)).count() == 0
    nn = validation.check_not_null(domain(t)).collect()
    assert len(nn) == 28 and all(r.issue_count == 0 for r in nn)
    types = validation.check_types(domain(t)).collect()
    assert len(types) == 22 and all(r.issue_count == 0 for r in types)
    report = validation.constraint_report(domain(t)).collect()
    assert len(report) == 62 and all(r.issue_count == 0 for r in report)


def test_removed_member_is_found(t):
    members = t["member_accounts"].where("member_id <> 2")
    fk = validation.check_foreign_keys(domain(t, member_accounts=members)).collect()
    assert [(r.constraint_name, r.row_id, r.missing_key) for r in fk] == [("FK_Fields_Member", 3, 2)]
    orphans = {r.check_name: r.issue_count for r in
               validation.orphan_counts(t["farm_fields"], members, t["harvests"]).collect()}
    assert orphans == {"Orphaned fields (no member)": 1, "Orphaned harvests (no field)": 0}
    rep = productivity.field_productivity(t["farm_fields"], members, t["crop_types"], t["harvests"])
    assert 3 not in {r.field_id for r in rep.collect()}


def test_removed_field_orphans_its_harvests(t):
    fields = t["farm_fields"].where("field_id <> 5")
    fk = validation.check_foreign_keys(domain(t, farm_fields=fields)).where(
        "constraint_name = 'FK_Harvests_Field'").collect()
    assert sorted(r.row_id for r in fk) == [6, 7]
    orphans = {r.check_name: r.issue_count for r in
               validation.orphan_counts(fields, t["member_accounts"], t["harvests"]).collect()}
    assert orphans["Orphaned harvests (no field)"] == 2


def test_repeated_member_number_and_repeated_rows(spark, t):
    members = t["member_accounts"].unionByName(
        t["member_accounts"].where("member_id = 1").withColumn("member_id", F.lit(9).cast("bigint")))
    harvests = t["harvests"].unionByName(t["harvests"].where("harvest_id = 1"))
    dup = validation.check_unique(domain(t, member_accounts=members, harvests=harvests)).collect()
    assert sorted((r.table_name, r.column_name, r.key_value, r.row_count) for r in dup) == [
        ("harvests", "harvest_id", "1", 2), ("member_accounts", "member_number", "M001", 2)]
    kept = loads.member_load(members).accepted
    assert sorted(r.member_id for r in kept.collect()) == [1, 2, 3]


def test_null_and_long_values_are_counted(t):
    harvests = t["harvests"].withColumn("harvest_date", F.when(F.col("harvest_id") == 3, None).otherwise(
        F.col("harvest_date")))
    members = t["member_accounts"].withColumn("state", F.when(F.col("member_id") == 1, "Iowa").otherwise(
        F.col("state")))
    nn = {(r.table_name, r.column_name): r.issue_count for r in
          validation.check_not_null(domain(t, harvests=harvests)).collect()}
    assert nn[("harvests", "harvest_date")] == 1
    ln = {(r.table_name, r.column_name): r.issue_count for r in
          validation.check_types(domain(t, member_accounts=members)).collect()}
    assert ln[("member_accounts", "state")] == 1
    assert sum(ln.values()) == 1


def test_stale_yield_fails_validation_and_shows_in_diff(spark, t):
    stale = t["harvests"].withColumn("yield_bushels", F.when(F.col("harvest_id") == 1, F.lit(D("999.00"))).otherwise(
        F.col("yield_bushels")).cast("decimal(12,2)"))
    status = {r.harvest_id: r.validation_status for r in validation.validate_generated(stale).collect()}
    assert status[1] == "FAIL" and status[2] == "PASS"
    diff = migration.reconcile_rows(t["harvests"], stale, ["harvest_id"],
                                    [c for c in t["harvests"].columns if c != "harvest_id"]).collect()
    assert [(r.harvest_id, r.status, r.changed_columns) for r in diff] == [(1, "changed", ["yield_bushels"])]


def test_reconcile_rows_missing_and_extra(t):
    src = t["harvests"].where("harvest_id <> 7")
    tgt = t["harvests"].where("harvest_id <> 1")
    diff = {r.harvest_id: (r.status, r.changed_columns) for r in
            migration.reconcile_rows(src, tgt, ["harvest_id"], ["quantity", "unit_type"]).collect()}
    assert diff == {1: ("missing", None), 7: ("extra", None)}


def test_reconcile_counts(spark, t):
    rc = {r.table_name: (r.source_rows, r.target_rows, r.status) for r in migration.reconcile_counts(
        {"harvests": t["harvests"].limit(3)}, {"harvests": t["harvests"], "crop_types": t["crop_types"]}).collect()}
    assert rc == {"harvests": (3, 7, "mismatch"), "crop_types": (None, 5, "missing_in_source")}


def test_empty_tables_report_zero_counts(spark, t):
    empty = {s.name: t[s.name].limit(0) for s in DOMAIN_TABLES}
    assert {r.table_name: r.row_count for r in validation.row_counts(empty).collect()} == {
        s.name: 0 for s in DOMAIN_TABLES}
    orphans = validation.orphan_counts(empty["farm_fields"], empty["member_accounts"], empty["harvests"])
    assert [r.issue_count for r in orphans.collect()] == [0, 0]


def test_harvest_quarantine_reasons(spark, t):
    bad = spark.createDataFrame([
        golden.harvest(20, 99, 1, None, "1.00", "bushels", "1"),
        golden.harvest(21, 1, 77, golden.date(2024, 1, 1), "1.00", "x" * 21, "12345678901"),
    ], t["harvests"].schema)
    q = {r.harvest_id: r.reasons for r in loads.harvest_quarantine(
        t["harvests"].unionByName(bad), t["farm_fields"], t["crop_types"]).collect()}
    assert q == {20: ["null_harvest_date", "unknown_field"],
                 21: ["long_grade_code", "long_unit_type", "unknown_crop"]}
    loaded = loads.harvest_load(t["harvests"].unionByName(bad), t["farm_fields"], t["crop_types"]).accepted
    assert sorted(r.harvest_id for r in loaded.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_defaults_fill_only_omitted_columns(spark, t):
    at = datetime(2025, 1, 1)
    filled = loads.member_defaults(t["member_accounts"], at).collect()
    assert {r.status for r in filled} == {"Active"} and {r.created_date for r in filled} == {at}
    crops = t["crop_types"].withColumn("water_requirement", F.lit(None).cast("string"))
    seeded = loads.crop_seed_load(crops, at).accepted.collect()
    assert all(r.water_requirement is None and r.modified_date == at for r in seeded)


def test_boundaries(spark):
    # Boundaries made up for the test, valid and malformed.
    df = spark.createDataFrame([
        (1, "POLYGON((0 0, 1 0, 1 1, 0 0))"), (2, " polygon ((0 0,1 0,1 1,0.0 0)) "), (3, "POINT(0 0)"),
        (4, "POLYGON((0 0, 1 0, 1 1, 0 1))"), (5, None), (6, "MULTIPOLYGON(((0 0,1 0,1 1,0 0)))"),
        (7, "0103000000"), (8, "POLYGON((0 0, 1 0, 0 0))"),
    ], "field_id bigint, gps_boundary string")
    got = {r.field_id: r.boundary_status for r in migration.migrate_boundaries(df).collect()}
    assert got == {1: "polygon", 2: "polygon", 3: "not_polygon", 4: "not_polygon", 5: "missing",
                   6: "not_polygon", 7: "not_polygon", 8: "not_polygon"}


def test_migrate_harvests_checks_keys(spark, t):
    legacy = t["harvests"].select(*[F.col(c).alias(n) for c, n in migration.LEGACY_HARVEST_NAMES.items()])
    migrated = migration.migrate_harvests(legacy)
    assert migrated.columns == t["harvests"].columns
    assert sorted(migrated.collect()) == sorted(t["harvests"].collect())
    with pytest.raises(ValueError):
        migration.assert_unique_keys(legacy.unionByName(legacy.limit(1)), "HarvestId")


def test_checksums_ignore_order_and_partitioning_but_see_changes(spark, t):
    cols = t["harvests"].columns
    shuffled = t["harvests"].repartition(3).orderBy(F.rand(7))
    same = migration.reconcile_checksums({"harvests": (t["harvests"], shuffled)}, {"harvests": cols}).first()
    assert same.status == "match" and same.source_rows == 7
    changed = t["harvests"].withColumn("grade_code", F.when(F.col("harvest_id") == 3, "91").otherwise(
        F.col("grade_code")))
    diff = migration.reconcile_checksums({"harvests": (t["harvests"], changed)}, {"harvests": cols}).first()
    assert diff.status == "mismatch" and diff.source_rows == diff.target_rows


def test_reconciling_a_report_with_itself_finds_nothing(spark, sf001):
    from coop_analytics.operators import settlement
    from coop_analytics.sources.tables import Tables

    t = Tables(spark, sf001)
    pay = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    cols = ["total_yield", "average_grade", "quality_multiplier", "crop_type_id", "price_per_bushel",
            "total_payment"]
    assert migration.reconcile_rows(pay, pay, ["member_id", "settlement_year"], cols).count() == 0
    rep = productivity.field_productivity(t.farm_fields, t.member_accounts, t.crop_types, t.harvests)
    other = [c for c in rep.columns if c != "field_id"]
    assert migration.reconcile_rows(rep, rep, ["field_id"], other).count() == 0
