"""Migration of the whole legacy database, rows inserted without keys, and names with schemas."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from coop_analytics.operators import loads, migration
from coop_analytics.operators.changes import apply_feed
from coop_analytics.plans import database_migration, sql_catalog
from coop_analytics.schema import FARM_FIELDS, MEMBER_ACCOUNTS, MEMBER_SEED, legacy_name
from coop_analytics.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of

NOW = datetime(2025, 1, 1)


def test_members_without_keys_are_numbered_after_the_largest(spark):
    day = date(2024, 5, 1)
    rows = [("N2", "Ann", "Low", None, None, day, None), ("N1", "Bo", "High ", None, None, day, "Active"),
            ("N1", "Bo", "High ", None, None, day, "Active"), ("M1", "Taken", "Number", None, None, day, "Active"),
            ("m1", "Lower", "Case", None, None, day, "Active"), ("N3", None, "Nameless", None, None, day, "Active"),
            ("N4", "Long", "x" * 51, None, None, day, "Active")]
    members = spark.createDataFrame([(7, "M1")], "member_id long, member_number string")
    got = loads.member_seed_load(spark.createDataFrame(rows, MEMBER_SEED.schema), members, NOW)
    assert got.accepted.columns == MEMBER_ACCOUNTS.column_names
    found = {r.member_number: (r.member_id, r.last_name, r.status, r.city, r.created_date) for r in got.accepted.collect()}
    assert found == {"N1": (8, "High ", "Active", None, NOW), "N2": (9, "Low", None, None, NOW),
                     "m1": (10, "Case", "Active", None, NOW)}
    assert {r.member_number: r.reasons for r in got.rejected.collect()} == {
        "M1": ["taken_member_number"], "N3": ["null_first_name"], "N4": ["long_last_name"]}


def test_crops_without_keys(spark):
    crops = spark.createDataFrame([("Rye", "Fall", 200, None, None, None), ("Oats", "Spring", 90, None, None, None)],
                                  "name string, growing_season string, days_to_maturity int, min_temperature decimal(5,2), "
                                  "max_temperature decimal(5,2), water_requirement string")
    got = loads.crop_seed_load(crops, NOW, floor=3).accepted.collect()
    assert {(r.crop_type_id, r.name) for r in got} == {(4, "Oats"), (5, "Rye")}


def test_only_polygons_are_held(spark):
    good = "POLYGON ((0 0, 0 1, 1 1, 0 0))"
    fields = spark.createDataFrame([(1, good), (2, "POINT (1 2)"), (3, None)], "field_id long, gps_boundary string")
    held, aside = migration.hold_polygons(fields)
    assert {tuple(r) for r in held.collect()} == {(1, good), (2, None), (3, None)}
    assert [tuple(r) for r in aside.collect()] == [(2, "POINT (1 2)")]


def test_references_match_loaded_rows_only(spark, data_root):
    d = os.path.join(data_root, "odd")
    moved = database_migration.DatabaseMigration(spark, d)
    for r in moved.report().collect():
        assert r.source_rows == r.loaded_rows + r.rejected_rows
    ids = lambda df, c: {r[0] for r in df.select(c).distinct().collect()}
    members, fields = ids(moved.member_accounts, "member_id"), ids(moved.farm_fields, "field_id")
    assert ids(moved.farm_fields, "member_id") <= members and ids(moved.harvests, "field_id") <= fields
    for r in moved.rejected["farm_fields"].collect():
        assert ("unknown_member" in r.reasons) == (r.member_id is not None and r.member_id not in members)


def test_legacy_names():
    assert [legacy_name(c) for c in ("gps_boundary", "crop_type_id")] == ["GPSBoundary", "CropTypeId"]
    assert len(FARM_FIELDS.columns) == 10


def test_column_changes_follow_the_logged_images(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    fed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)
    want = []
    for r in fed.audit(log_deletes=True).collect():
        old, new = ({} if v is None else json.loads(v, parse_float=str, parse_int=str)[0] for v in (r.old_value, r.new_value))
        want += [(r.statement_id, r.harvest_id, c) for c in {*old, *new} - {"harvest_id"} if old.get(c) != new.get(c)]
    got = fed.column_changes()
    assert sorted(want) == sorted((r.statement_id, r.harvest_id, r.column_name) for r in got.collect())
    text = got.where("column_name = 'created_date' AND new_value IS NOT NULL").select(F.length("new_value")).distinct().collect()
    assert [r[0] for r in text] in ([26], [])


def test_tables_answer_under_their_schemas(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    found = {r.check_name: r.result for r in sql_catalog.sql_validation_job(spark, d).collect()}
    t = Tables(spark, d)
    assert found["harvests"] == t.harvests.count() and found["fields"] == t.farm_fields.count()
    lost = spark.sql("SELECT count(*) FROM crop_management.harvests h LEFT JOIN crop_management.fields f "
                     "ON h.field_id = f.field_id WHERE f.field_id IS NULL").first()[0]
    assert found["Orphaned harvests (no field)"] == lost
    assert spark.sql("SELECT crop_management.calculate_yield_bushels(10, 'tonnes')").first()[0] is not None
    assert_same_rows(rows_of(spark.table("crop_management.vw_field_productivity")), rows_of(sql_catalog.sql_views_job(spark, d)))
