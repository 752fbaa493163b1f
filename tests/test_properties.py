"""Properties over generated harvest tables (values made up for the tests)."""

from __future__ import annotations

import os
from datetime import date, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coop_analytics.operators import productivity, settlement
from coop_analytics.operators.sql import query_sql
from coop_analytics.schema import HARVESTS
from tests import golden
from tests.conftest import assert_same_rows, duck_rows, rows_of

UNITS = ["bushels", "tonnes", "Tonnes ", " tonnes", "tonnes ", "hundredweight", "kilograms", "KILOGRAMS  ",
         "crates", None]
GRADES = ["92", "89.99", " 90", "70 ", "+85.5", "-3", "100.005", "999.995", "A", "", "8O", None,
          "12345678901"]

harvest_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=40),                    # harvest_id (repeats are copies)
        st.sampled_from([1, 2, 3, 5, 77]),                         # field_id, 77 unknown
        st.sampled_from([1, 2, 3, 5, 99]),                         # crop_type_id, 99 unknown
        st.one_of(st.none(), st.integers(min_value=0, max_value=1500)),
        st.decimals(min_value=Decimal("-50"), max_value=Decimal("5000"), places=2, allow_nan=False),
        st.sampled_from(UNITS),
        st.sampled_from(GRADES),
    ),
    min_size=1, max_size=25,
)


def _table(spark, rows):
    seen = {}
    for hid, field, crop, day, qty, unit, grade in rows:
        d = None if day is None else date(2022, 1, 1) + timedelta(days=day)
        seen.setdefault(hid, (hid, field, crop, d, qty, unit, None, None, grade, golden.T0))
    data = list(seen.values()) + [seen[k] for k in list(seen)[:2]]
    return spark.createDataFrame(data, HARVESTS.schema)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from coop_analytics.sources.tables import Tables

    t = Tables(spark, sf001)
    one = settlement.member_payments(t.harvests.coalesce(1), t.farm_fields, t.commodity_prices)
    many = settlement.member_payments(t.harvests.repartition(13), t.farm_fields.repartition(5),
                                      t.commodity_prices.repartition(3))
    assert_same_rows(rows_of(one), rows_of(many))


def test_field_totals_add_up(spark, sf001):
    from pyspark.sql import functions as F

    from coop_analytics.functions.units import yield_bushels
    from coop_analytics.operators.common import distinct_harvests
    from coop_analytics.sources.tables import Tables

    t = Tables(spark, sf001)
    rep = productivity.field_productivity(t.farm_fields, t.member_accounts, t.crop_types, t.harvests)
    total = rep.agg(F.sum("total_yield"), F.sum("harvest_count")).first()
    fields_with_member = t.farm_fields.join(t.member_accounts.select("member_id"), "member_id", "left_semi")
    h = distinct_harvests(t.harvests).join(fields_with_member.select("field_id"), "field_id", "left_semi")
    expect = h.agg(F.sum(yield_bushels(F.col("quantity"), F.col("unit_type"))), F.count(F.lit(1))).first()
    assert total[0] == expect[0] and total[1] == expect[1]


statements = st.lists(
    st.tuples(
        st.sampled_from(["INSERT", "UPDATE", "DELETE", "MERGE"]),
        st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=12)),
                           st.sampled_from([1, 2, 3, 77]),                      # field, 77 unknown
                           st.sampled_from([1, 2, 99]),                         # crop, 99 unknown
                           st.decimals(min_value=Decimal("0"), max_value=Decimal("900"), places=2,
                                       allow_nan=False),
                           st.sampled_from(["bushels", "tonnes", None])),
                 min_size=1, max_size=4),
    ),
    min_size=1, max_size=12,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(stmts=statements)
def test_generated_feeds_match_row_by_row_replay(spark, stmts):
    from datetime import datetime

    from coop_analytics.operators.changes import apply_feed
    from coop_analytics.schema import HARVEST_CHANGES
    from tests.sequential import replay

    t = golden.tables(spark)
    rows = []
    for i, (op, items) in enumerate(stmts):
        for key, field, crop, qty, unit in items:
            rows.append((i + 1, op, "clerk", datetime(2025, 1, 1), key, field, crop, date(2024, 5, 1), qty, unit,
                         None, "80", golden.T0))
    rows += rows[:2]
    feed = spark.createDataFrame(rows, HARVEST_CHANGES.schema)
    fed = apply_feed(t["harvests"], feed, t["farm_fields"], t["crop_types"], chunk_width=3)
    start = [r.asDict() for r in t["harvests"].collect()]
    state, audit, rejects = replay(start, [r.asDict() for r in feed.collect()], {1, 2, 3, 4, 5},
                                   {1, 2, 3, 4, 5})
    assert {r.harvest_id: r.asDict() for r in fed.snapshot().collect()} == state
    assert sorted((tuple(r) for r in fed.rejects().collect()), key=repr) == sorted(rejects, key=repr)
    got = sorted((r.statement_id, r.harvest_id, r.change_type) for r in fed.audit(log_deletes=True).collect())
    assert got == sorted((s, k, op) for s, k, op, _, _ in audit)


acreages = st.lists(st.one_of(st.none(), st.decimals(min_value=Decimal("0"), max_value=Decimal("500"), places=2,
                                                     allow_nan=False)), min_size=5, max_size=5)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=harvest_rows, acres=acreages)
def test_productivity_matches_sql_on_generated_harvests(spark, tmp_path_factory, rows, acres):
    import duckdb
    from pyspark.sql import functions as F

    t = golden.tables(spark)
    harvests = _table(spark, rows)
    by_id = dict(zip([1, 2, 3, 4, 5], acres))
    fields = t["farm_fields"].withColumn(
        "acreage", F.element_at(F.create_map(*[x for k, v in by_id.items() for x in (F.lit(k), F.lit(v))]),
                                F.col("field_id")).cast("decimal(10,2)"))
    members = t["member_accounts"].where("member_id <> 3")
    d = str(tmp_path_factory.mktemp("gen"))
    con = duckdb.connect()
    for name, df in (("harvests", harvests), ("farm_fields", fields), ("member_accounts", members),
                     ("crop_types", t["crop_types"])):
        df.coalesce(1).write.parquet(os.path.join(d, name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}/*.parquet')")
    got = productivity.field_productivity(fields, members, t["crop_types"], harvests)
    assert_same_rows(rows_of(got), duck_rows(con, query_sql("field_productivity")))
