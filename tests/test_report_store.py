"""Stored harvests: the same rows as the tables, little to read for a lookup, and a join that moves nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coop_analytics.functions.units import yield_bushels
from coop_analytics.plans import report_store
from coop_analytics.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def stored(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    return t, report_store.store(t.harvests, t.farm_fields, buckets=4, rows_per_group=100)


def groups_read(spark, schema, column, low, high):
    """Share of row groups whose statistics let a reader look for ``low`` to ``high``, of the buckets it has to open."""
    files = [f.removeprefix("file:") for f in spark.table(f"{schema}.harvests").inputFiles()]
    hit = total = 0
    for file in files:
        data = pq.ParquetFile(file).metadata
        at = data.schema.to_arrow_schema().names.index(column)
        for i in range(data.num_row_groups):
            s = data.row_group(i).column(at).statistics
            hit += s.has_min_max and s.min <= high and s.max >= low
            total += 1
    return hit / total, total


def test_output_and_lookups_hold_the_same_rows(spark, stored):
    t, schema = stored
    h = t.harvests.distinct().withColumn("yield_bushels", yield_bushels(F.col("quantity"), F.col("unit_type")))
    want = h.join(t.farm_fields.drop("created_date"), "field_id").select(*report_store.REPORT_COLUMNS)
    assert_same_rows(rows_of(report_store.report(spark, schema)), rows_of(want))
    for condition in ("field_id = 7", "harvest_date BETWEEN '2019-03-01' AND '2019-04-15'", "harvest_date IS NULL"):
        found = report_store.stored_harvests(spark, schema).where(condition)
        assert_same_rows(rows_of(found), rows_of(h.where(condition).select(*found.columns)))


def test_either_lookup_skips_most_row_groups(spark, stored):
    t, schema = stored
    days = t.harvests.agg(F.expr("percentile_approx(harvest_date, 0.4)"), F.expr("percentile_approx(harvest_date, 0.42)")).first()
    by_field, total = groups_read(spark, schema, "field_id", 700, 700)
    by_date, _ = groups_read(spark, schema, "harvest_date", *days)
    assert total > 100 and by_field < 0.25 and by_date < 0.35


def test_join_moves_neither_table(spark, stored):
    _, schema = stored

    def plan(df, **settings):
        before = {k: spark.conf.get(k) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            return df()._jdf.queryExecution().executedPlan().toString()
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)

    joined = plan(lambda: report_store.report(spark, schema), **{"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "SortMergeJoin" in joined and "Exchange" not in joined
    lookup = plan(lambda: report_store.stored_harvests(spark, schema).where("field_id = 7"),
                  **{"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    assert "SelectedBucketsCount: 1 out of 4" in lookup
