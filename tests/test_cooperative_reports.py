"""Plans, shares, key ranges and load files against plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from coop_analytics.operators import production
from coop_analytics.operators.hash_tree import differing_ranges, reconcile_by_ranges, summarize
from coop_analytics.operators.market import prorated_payments
from coop_analytics.operators.migration import reconcile_rows
from coop_analytics.operators.rotation_plan import rotation_plan
from coop_analytics.plans import target_database
from coop_analytics.plans.database_migration import DatabaseMigration
from coop_analytics.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_shares_use_up_the_money(spark):
    rows = [(m, 2020 + m % 3, Decimal(m % 11 * 37 + m % 2) / 10 - 5) for m in range(90)] + [(91, 2020, None), (92, 2030, Decimal("0.0001"))]
    found = defaultdict(dict)
    for r in prorated_payments(spark.createDataFrame(rows, "member_id long, settlement_year int, total_payment decimal(19,4)"), Decimal("1000.01")).collect():
        found[r.settlement_year][r.member_id] = r.prorated_payment
    years = defaultdict(dict)
    for m, y, p in rows:
        if p is not None and p > 0:
            years[y][m] = Fraction(p)
    assert found.keys() == years.keys()
    for y, part in years.items():
        exact = {m: 100001 * p / sum(part.values()) for m, p in part.items()}
        cents = {m: int(x) for m, x in exact.items()}
        for m in sorted(exact, key=lambda m: (cents[m] - exact[m], m))[:100001 - sum(cents.values())]:
            cents[m] += 1
        assert found[y] == {m: Decimal(c) / 100 for m, c in cents.items()} and sum(found[y].values()) == Decimal("1000.01")


def test_only_differing_ranges_are_joined(spark):
    table = spark.range(-5000, 60_000).select(F.col("id").alias("k"), (F.col("id") % 97).alias("v"))
    other = table.where("k <> 17").withColumn("v", F.when(F.col("k") == -4000, -1).otherwise(F.col("v"))).union(
        spark.createDataFrame([(90_000, 1), (None, 3)], "k long, v long"))
    ranges = differing_ranges(*(summarize(t, "k", ["v"], 100) for t in (table, other)), fanout=4)
    assert {r[0] for r in ranges.collect()} == {-40, 0, 900, None}
    assert_same_rows(rows_of(reconcile_by_ranges(table, other, "k", ["v"], 100)), rows_of(reconcile_rows(table, other, ["k"], ["v"])))
    assert reconcile_by_ranges(table, table, "k", ["v"]).count() == 0
    assert reconcile_by_ranges(table.limit(0), table.limit(0), "k", ["v"]).count() == 0


def test_load_lines_give_the_rows_back(spark, small):
    moved = DatabaseMigration(spark, small).member_accounts
    back = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}

    def value(text):
        out, i = "", 0
        while i < len(text):
            step = 2 if text[i] == "\\" else 1
            out, i = out + back.get(text[i:i + step], text[i:i + step]), i + step
        return out

    lines = target_database.target_load_files(spark, small).where("table_name = 'members.member_accounts'").collect()
    found = {r.row_id: [None if v == "\\N" else value(v) for v in r.line.split("\t")] for r in lines}
    want = {int(r.member_id): [None if v is None else str(v) for v in r] for r in moved.select(*[
        F.col(c).cast("string") if c not in ("created_date", "modified_date") else F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c)
        for c in moved.columns]).collect()}
    assert found == want


def test_resync_counts_add_up(spark, small):
    loaded = {r.table_name: r.loaded_rows for r in DatabaseMigration(spark, small).report().collect()}
    found = {r.table_name: r for r in target_database.resync_database(spark, small).collect()}
    t = Tables(spark, small)
    for name, r in found.items():
        assert r.inserted_rows + r.updated_rows + r.unchanged_rows == loaded[name]
        assert r.deleted_rows + r.updated_rows + r.unchanged_rows == t[name].distinct().count()
    assert found.keys() == loaded.keys() and found["harvests"].updated_rows > 0


def test_more_harvests_make_more_tasks(spark, monkeypatch):
    fields = spark.createDataFrame([(i, i % 5, Decimal(10 + i), "clay") for i in range(20)],
                                   "field_id long, member_id long, acreage decimal(10,2), soil_type string")
    rows = [(i, i % 20, i % 3, date(2020 + i % 4, 5, 1), Decimal(i), "bushels") for i in range(240)]
    harvests = spark.createDataFrame([*rows, rows[7]], "harvest_id long, field_id long, crop_type_id long, harvest_date date, quantity decimal(12,2), unit_type string")
    whole = rows_of(production.production_report(harvests, fields))
    monkeypatch.setattr(production, "HARVESTS_PER_TASK", 10)
    split = production.production_report(harvests, fields)
    # 25 tasks, though the session has 8 shuffle partitions.
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert all(re.search(rf"hashpartitioning\({key}#\d+L, 25\)", plan) for key in ("field_id", "member_id"))
    assert rows_of(split) == whole and len(whole) == 4 * 3 + 4 + 3 + 1
