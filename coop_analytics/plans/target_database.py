"""Handing the migrated tables over to the target database, and keeping them in line with the legacy one."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.operators.common import distinct_harvests
from coop_analytics.operators.load_profiles import value_text
from coop_analytics.operators.migration import reconcile_rows
from coop_analytics.plans.database_migration import MIGRATED, DatabaseMigration
from coop_analytics.plans.sql_catalog import QUALIFIED_NAMES
from coop_analytics.schema import HARVESTS, TableSpec
from coop_analytics.session import new_output_path
from coop_analytics.sources.sinks import write_table

#: Columns that the target computes itself.
GENERATED = {HARVESTS.name: "yield_bushels"}
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def copy_line(spec: TableSpec) -> Column:
    """A row in PostgreSQL's COPY text format: values between tabs, NULL as ``\\N``, marks in text escaped."""
    values = []
    for c in spec.columns:
        if c.name != GENERATED.get(spec.name):
            text = value_text(F.col(c.name), c.dtype)
            for mark, escaped in ESCAPES.items():
                text = F.replace(text, F.lit(mark), F.lit(escaped))
            values.append(F.coalesce(text, F.lit("\\N")))
    return F.concat_ws("\t", *values)


def target_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each migrated table as text files for COPY; returns the lines with their table and key.

    Beside them lies ``load_order``, a table with the order that foreign keys accept, each
    table's folder and its next free key.
    """
    root, moved = new_output_path(spark, "target_load_files"), DatabaseMigration(spark, data_dir)
    parts, steps = [], []
    specs = {s.name: s for s in MIGRATED}
    for i, (name, target) in enumerate(QUALIFIED_NAMES.items(), 1):
        spec, folder = specs[name], os.path.join(root, target)
        rows = getattr(moved, name)
        lines = rows.select(F.lit(target).alias("table_name"), F.col(spec.key).alias("row_id"), copy_line(spec).alias("line"))
        lines.select("line").write.text(folder)
        parts.append(lines)
        steps.append(rows.agg(F.lit(i).alias("step"), F.lit(target).alias("table_name"), F.lit(folder).alias("folder"),
                              (F.coalesce(F.max(spec.key), F.lit(0)) + 1).alias("next_key")))
    reduce(DataFrame.unionAll, steps).coalesce(1).write.json(os.path.join(root, "load_order"))
    return reduce(DataFrame.unionAll, parts)


def resync_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the target tables in line with a fresh legacy export; returns what changed in each.

    A table's new version goes to a new folder: equal rows as they are present, and the migrated
    rows where they differ. The given tables stay as they are.
    """
    moved, parts = DatabaseMigration(spark, data_dir), []
    for spec in MIGRATED:
        wanted, present = getattr(moved, spec.name), moved.tables[spec.name]
        if spec is HARVESTS:
            present = distinct_harvests(present)
        found = reconcile_rows(wanted, present, [spec.key], [c for c in spec.column_names if c != spec.key])
        found = write_table(found.select(spec.key, "status"), new_output_path(spark, f"{spec.name}_differences"))
        kept = present.join(found, spec.key, "left_anti")
        new = wanted.join(found.where("status <> 'extra'"), spec.key, "left_semi")
        written = write_table(kept.unionByName(new), new_output_path(spark, f"{spec.name}_resynced"), cluster_by=[spec.key])
        count = {status: F.count_if(F.col("status") == status) for status in ("missing", "changed", "extra")}
        size = written.select(F.count(F.lit(1))).scalar()
        parts.append(found.agg(*[c.alias(s) for s, c in count.items()]).withColumn("n", size).select(
            F.lit(spec.name).alias("table_name"), F.col("missing").alias("inserted_rows"), F.col("changed").alias("updated_rows"),
            F.col("extra").alias("deleted_rows"), (F.col("n") - F.col("missing") - F.col("changed")).alias("unchanged_rows")))
    return reduce(DataFrame.unionAll, parts)
