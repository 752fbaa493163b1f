"""Moving the legacy database into the target tables, and comparing the two.

Each table is loaded under its constraints: rows that break one go to a
quarantine with their reasons. A reference has to match a row that was itself
loaded, so parents are written before the tables that refer to them.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.operators import loads, migration
from coop_analytics.operators.common import distinct_harvests
from coop_analytics.schema import COMMODITY_PRICES, CROP_TYPES, FARM_FIELDS, HARVESTS, MEMBER_ACCOUNTS, TableSpec
from coop_analytics.session import new_output_path
from coop_analytics.sources.sinks import write_table, year_partition
from coop_analytics.sources.tables import Tables

MIGRATED = (CROP_TYPES, MEMBER_ACCOUNTS, FARM_FIELDS, HARVESTS, COMMODITY_PRICES)


class DatabaseMigration:
    """The target tables, each written when first asked for. ``rejected`` fills along the way."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.tables = spark, Tables(spark, data_dir)
        self.rejected: dict[str, DataFrame] = {}

    def _source(self, spec: TableSpec) -> DataFrame:
        return migration.rename_legacy(self.tables[f"legacy_{spec.name}"], spec)

    def _stage(self, checked: DataFrame) -> DataFrame:
        return write_table(checked, new_output_path(self.spark, "migration_checked"))

    def _write(self, spec: TableSpec, found: loads.LoadResult, **layout) -> DataFrame:
        self.rejected[spec.name] = write_table(found.rejected, new_output_path(self.spark, f"{spec.name}_quarantine"))
        return write_table(found.accepted, new_output_path(self.spark, spec.name), **layout)

    @cached_property
    def crop_types(self) -> DataFrame:
        return self._write(CROP_TYPES, loads.crop_load(self._source(CROP_TYPES), self._stage))

    @cached_property
    def member_accounts(self) -> DataFrame:
        found = loads.member_load(self._source(MEMBER_ACCOUNTS), self._stage)
        return self._write(MEMBER_ACCOUNTS, found, cluster_by=["member_id"])

    @cached_property
    def farm_fields(self) -> DataFrame:
        found = loads.field_load(self._source(FARM_FIELDS), self.member_accounts, self.crop_types, self._stage)
        held, aside = migration.hold_polygons(found.accepted)
        write_table(aside, new_output_path(self.spark, "boundaries_aside"))
        return self._write(FARM_FIELDS, loads.LoadResult(held, found.rejected), cluster_by=["field_id"])

    @cached_property
    def harvests(self) -> DataFrame:
        found = loads.harvest_load(self._source(HARVESTS), self.farm_fields, self.crop_types, self._stage)
        return self._write(HARVESTS, found, partition_by=[year_partition("harvest_date")],
                           cluster_by=["field_id", "harvest_date"])

    @cached_property
    def commodity_prices(self) -> DataFrame:
        found = loads.price_load(self._source(COMMODITY_PRICES), self.crop_types, self._stage)
        return self._write(COMMODITY_PRICES, found, cluster_by=["crop_type_id", "market_date"])

    def report(self) -> DataFrame:
        """Per target table: rows exported, loaded and rejected."""
        parts = []
        for spec in MIGRATED:
            loaded = getattr(self, spec.name)
            sides = {"source_rows": self.tables[f"legacy_{spec.name}"], "loaded_rows": loaded,
                     "rejected_rows": self.rejected[spec.name]}
            parts += [df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(spec.name).alias("table_name"), *[(F.col("n") if s == side else F.lit(0).cast("long")).alias(s) for s in sides])
                for side, df in sides.items()]
        return reduce(DataFrame.unionAll, parts).groupBy("table_name").agg(
            *[F.sum(s).alias(s) for s in ("source_rows", "loaded_rows", "rejected_rows")])


def migrate_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy crops as the target crop table."""
    return DatabaseMigration(spark, data_dir).crop_types


def migrate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy members as the target member table."""
    return DatabaseMigration(spark, data_dir).member_accounts


def migrate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy fields of migrated members as the target field table, which holds polygons only."""
    return DatabaseMigration(spark, data_dir).farm_fields


def migrate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all five exported tables and report how many rows of each were loaded or rejected."""
    return DatabaseMigration(spark, data_dir).report()


def reconcile_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing, extra or changed between each legacy table and its target, by key."""
    t, parts = Tables(spark, data_dir), []
    for spec in MIGRATED:
        target = t[spec.name]
        if spec is HARVESTS:
            target = distinct_harvests(target.repartition(spec.key))
        source = migration.rename_legacy(t[f"legacy_{spec.name}"], spec)
        found = migration.reconcile_rows(source, target, [spec.key], [c for c in spec.column_names if c != spec.key])
        parts.append(found.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_id"), "status",
                                  "changed_columns"))
    return reduce(DataFrame.unionAll, parts)
