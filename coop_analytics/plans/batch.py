"""Batch jobs: each reads the tables of one data folder, runs an operator and,
where the job produces a table, writes it and returns the written table.

Every job takes ``(spark, data_dir)``; parameters have documented defaults.
Output tables go to fresh folders under ``session.output_root`` (the session's
``coop.output.dir`` or its shared checkpoint folder).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.operators import (
    hash_tree,
    inventory,
    load_profiles,
    loads,
    market,
    migration,
    overlaps,
    prices,
    production,
    productivity,
    rotation,
    rotation_plan,
    settlement,
    units,
    validation,
)
from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests
from coop_analytics.schema import DOMAIN_TABLES, HARVESTS
from coop_analytics.session import new_output_path
from coop_analytics.sources.sinks import write_table, year_partition
from coop_analytics.plans import report_store
from coop_analytics.plans.change_log import apply_new_statements
from coop_analytics.sources.tables import Tables

# Load time used by the seed and default-filling jobs unless one is given, so
# that reruns produce identical rows.
DEFAULT_LOAD_TIME = datetime(2025, 1, 1, 0, 0, 0)


def _domain(t: Tables) -> dict[str, DataFrame]:
    return {s.name: t[s.name] for s in DOMAIN_TABLES}


def _write_quarantine(spark: SparkSession, name: str, rejected: DataFrame) -> DataFrame:
    return write_table(rejected, new_output_path(spark, f"{name}_quarantine"))


# ---- conversion and productivity -------------------------------------------------

def yield_bushels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h = distinct_harvests(Tables(spark, data_dir).harvests, ["harvest_id", "quantity", "unit_type"])
    return h.withColumn("yield_bushels", yield_bushels(F.col("quantity"), F.col("unit_type")))


def convert_units_job(spark: SparkSession, data_dir: str, to_unit: str = "tonnes") -> DataFrame:
    t = Tables(spark, data_dir)
    return units.convert_units(t.harvests, t.unit_factors, to_unit)


def field_productivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return productivity.field_productivity(t.farm_fields, t.member_accounts, t.crop_types, t.harvests)


def member_productivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return productivity.member_productivity(t.farm_fields, t.harvests)


def view_sample_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    first = t.farm_fields.join(t.member_accounts, "member_id", "left_semi").orderBy("field_id").limit(n)
    own = t.harvests.join(F.broadcast(first.select("field_id")), "field_id", "left_semi")
    return productivity.view_sample(productivity.field_productivity(first, t.member_accounts, t.crop_types, own), n)


# ---- prices and rotation ---------------------------------------------------------

def latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.latest_prices(Tables(spark, data_dir).commodity_prices)


def year_end_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.year_end_prices(Tables(spark, data_dir).commodity_prices)


def crop_year_end_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.crop_year_end_prices(Tables(spark, data_dir).commodity_prices)


def rotation_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rotation.rotation_candidates(t.farm_fields, t.crop_types, t.commodity_prices)


def optimal_rotation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for all fields, written keyed by field."""
    t = Tables(spark, data_dir)
    rec = rotation.optimal_rotation(t.farm_fields, t.crop_types, t.commodity_prices)
    return write_table(rec, new_output_path(spark, "optimal_rotation"), cluster_by=["field_id"])


def first_planted_field(spark: SparkSession, data_dir: str) -> int | None:
    row = (Tables(spark, data_dir).farm_fields.where(F.col("current_crop_id").isNotNull())
           .agg(F.min("field_id")).first())
    return row[0] if row else None


def optimal_rotation_lookup_job(spark: SparkSession, data_dir: str, field_id: int | None = None) -> DataFrame:
    """One field's recommendation; by default the lowest planted field id."""
    t = Tables(spark, data_dir)
    fid = field_id if field_id is not None else first_planted_field(spark, data_dir)
    fields = t.farm_fields.where(F.col("field_id") == F.lit(fid))
    return rotation.optimal_rotation(fields, t.crop_types, t.commodity_prices)


def rotation_by_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rotation.rotation_by_rules(t.farm_fields, t.crop_types, t.commodity_prices, t.rotation_rules)


def rotation_plan_job(spark: SparkSession, data_dir: str, seasons: int = rotation_plan.SEASONS) -> DataFrame:
    """Every field's best crops for the coming seasons, written keyed by field and season."""
    t = Tables(spark, data_dir)
    plans = rotation_plan.rotation_plan(t.farm_fields, t.crop_types, t.commodity_prices, t.rotation_rules, seasons)
    return write_table(plans, new_output_path(spark, "rotation_plan"), cluster_by=["field_id", "season"])


def reorder_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.reorder_report(Tables(spark, data_dir).fertilizer_stock)


# ---- settlement ------------------------------------------------------------------

def member_yield_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return settlement.member_yield(t.harvests, t.farm_fields)


def member_grade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return settlement.member_grade(t.harvests, t.farm_fields)


def quality_multiplier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return settlement.quality_multiplier(t.harvests, t.farm_fields)


def dominant_crop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return settlement.dominant_crop(t.harvests, t.farm_fields)


def member_crop_yield_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return settlement.member_crop_yield(t.harvests, t.farm_fields)


def _write_settlement(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, new_output_path(spark, name),
                       partition_by=[("year", F.col("settlement_year"))], cluster_by=["member_id"])


def member_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle every member and year; the settlement table is written by year,
    clustered by member."""
    t = Tables(spark, data_dir)
    pay = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    return _write_settlement(spark, "member_payments", pay)


def latest_harvest_year(spark: SparkSession, data_dir: str) -> int | None:
    return Tables(spark, data_dir).harvests.agg(F.max(F.year("harvest_date"))).first()[0]


def year_settlement_job(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Settle one year (by default the latest harvest year) and write its rows."""
    t = Tables(spark, data_dir)
    y = year if year is not None else latest_harvest_year(spark, data_dir)
    pay = settlement.year_settlement(t.harvests, t.farm_fields, t.commodity_prices, y)
    return _write_settlement(spark, "year_settlement", pay)


def member_payment_lookup_job(spark: SparkSession, data_dir: str, member_id: int | None = None,
                              year: int | None = None) -> DataFrame:
    """One member and year; by default the lowest member id owning a field, in
    the latest harvest year."""
    t = Tables(spark, data_dir)
    m = member_id if member_id is not None else t.farm_fields.agg(F.min("member_id")).first()[0]
    y = year if year is not None else latest_harvest_year(spark, data_dir)
    return settlement.member_payment_lookup(t.harvests, t.farm_fields, t.commodity_prices, m, y)


def member_payment_history_job(spark: SparkSession, data_dir: str, member_id: int | None = None) -> DataFrame:
    """Every settlement year of one member; by default the lowest member id owning a field."""
    t = Tables(spark, data_dir)
    m = member_id if member_id is not None else t.farm_fields.agg(F.min("member_id")).first()[0]
    return settlement.member_payment_history(t.harvests, t.farm_fields, t.commodity_prices, m)


def settlement_adjustments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What members are owed, or owe, once the change feed is applied to the harvests."""
    t = Tables(spark, data_dir)
    after = write_table(_feed(spark, data_dir).snapshot(), new_output_path(spark, "harvests_adjusted"))
    old, new = (settlement.member_payments(h, t.farm_fields, t.commodity_prices) for h in (t.harvests, after))
    return settlement.settlement_adjustments(old, new)


def settlement_by_crop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return settlement.settlement_by_crop(t.harvests, t.farm_fields, t.commodity_prices, t.grade_bands)


def member_settlement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment statements with member details; the report table is written."""
    t = Tables(spark, data_dir)
    pay = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    report = settlement.member_settlement_report(pay, t.member_accounts)
    return _write_settlement(spark, "member_settlement_report", report)


def prorated_payments_job(spark: SparkSession, data_dir: str, available: Decimal = market.AVAILABLE) -> DataFrame:
    """Split a fixed sum among each year's members in proportion to their payments; written by year and member."""
    t = Tables(spark, data_dir)
    pay = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    return _write_settlement(spark, "prorated_payments", market.prorated_payments(pay, available))


def harvest_market_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return market.harvest_market_value(t.harvests, t.commodity_prices)


def production_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly production with totals; the report table is written."""
    t = Tables(spark, data_dir)
    return write_table(production.production_report(t.harvests, t.farm_fields), new_output_path(spark, "production_report"))


def crop_sequence_yields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return production.crop_sequence_yields(t.harvests, t.farm_fields)


# ---- checks ----------------------------------------------------------------------

def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_not_null(_domain(Tables(spark, data_dir)))


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_unique(_domain(Tables(spark, data_dir)))


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_foreign_keys(_domain(Tables(spark, data_dir)))


def check_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_types(_domain(Tables(spark, data_dir)))


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.row_counts(_domain(Tables(spark, data_dir)))


def validate_generated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_generated(Tables(spark, data_dir).harvests)


def validate_generated_unrounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_generated(Tables(spark, data_dir).harvests, unrounded=True)


def orphan_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validation.orphan_counts(t.farm_fields, t.member_accounts, t.harvests)


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.column_profile(Tables(spark, data_dir).harvests)


def invalid_grades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from coop_analytics.functions.grades import is_invalid_grade

    h = distinct_harvests(Tables(spark, data_dir).harvests, ["harvest_id", "field_id", "grade_code"])
    return h.where(is_invalid_grade(F.col("grade_code")))


def unit_type_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from coop_analytics.operators.profiles import unit_type_profile

    return unit_type_profile(Tables(spark, data_dir).harvests)


def constraint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.constraint_report(_domain(Tables(spark, data_dir)))


# ---- loads -----------------------------------------------------------------------

def _staging(spark: SparkSession, name: str):
    """Writes a load's checked rows once; the accepted and the rejected ones are read from there."""
    return lambda checked: write_table(checked, new_output_path(spark, f"{name}_checked"))


def harvest_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loads.harvest_quarantine(t.harvests, t.farm_fields, t.crop_types)


def harvest_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load harvests: quarantine rejects, write the table partitioned by harvest year."""
    t = Tables(spark, data_dir)
    res = loads.harvest_load(t.harvests, t.farm_fields, t.crop_types, stage=_staging(spark, "harvests"))
    _write_quarantine(spark, "harvests", res.rejected)
    return write_table(res.accepted, new_output_path(spark, "harvests"),
                       partition_by=[year_partition("harvest_date")], cluster_by=["field_id", "harvest_date"])


def member_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    res = loads.member_load(Tables(spark, data_dir).member_accounts, stage=_staging(spark, "member_accounts"))
    _write_quarantine(spark, "member_accounts", res.rejected)
    return write_table(res.accepted, new_output_path(spark, "member_accounts"), cluster_by=["member_id"])


def field_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    res = loads.field_load(t.farm_fields, t.member_accounts, t.crop_types, stage=_staging(spark, "farm_fields"))
    _write_quarantine(spark, "farm_fields", res.rejected)
    return write_table(res.accepted, new_output_path(spark, "farm_fields"), cluster_by=["field_id"])


def price_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    res = loads.price_load(t.commodity_prices, t.crop_types, stage=_staging(spark, "commodity_prices"))
    _write_quarantine(spark, "commodity_prices", res.rejected)
    return write_table(res.accepted, new_output_path(spark, "commodity_prices"),
                       cluster_by=["crop_type_id", "market_date"])


def stock_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    res = loads.stock_load(Tables(spark, data_dir).fertilizer_stock, stage=_staging(spark, "fertilizer_stock"))
    _write_quarantine(spark, "fertilizer_stock", res.rejected)
    return write_table(res.accepted, new_output_path(spark, "fertilizer_stock"), cluster_by=["stock_id"])


def crop_seed_load_job(spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    res = loads.crop_seed_load(Tables(spark, data_dir).crop_types, load_time)
    _write_quarantine(spark, "crop_types", res.rejected)
    return write_table(res.accepted, new_output_path(spark, "crop_types"))


def member_seed_load_job(spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Number new members and write a member table of the existing and the new ones; returns the new ones.

    Seeding the written table again finds every number taken and adds nothing.
    """
    t = Tables(spark, data_dir)
    res = loads.member_seed_load(t.member_seed, t.member_accounts, load_time)
    _write_quarantine(spark, "member_seed", res.rejected)
    inserted = write_table(res.accepted, new_output_path(spark, "inserted_members"))
    write_table(t.member_accounts.unionByName(inserted), new_output_path(spark, "member_accounts"))
    return inserted


def apply_defaults_job(spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return loads.member_defaults(Tables(spark, data_dir).member_accounts, load_time)


def harvest_clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write harvests by calendar year, rows ordered by field then date in each year."""
    h = Tables(spark, data_dir).harvests
    return write_table(h, new_output_path(spark, "harvests_clustered"),
                       partition_by=[year_partition("harvest_date")], cluster_by=["field_id", "harvest_date"])


def harvest_report_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store harvests and fields for reporting; returns the stored harvests, each with its field."""
    t = Tables(spark, data_dir)
    return report_store.report(spark, report_store.store(t.harvests, t.farm_fields))


def harvest_load_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the harvests of each year of creation, store the profiles and merge the overall one from them."""
    harvests = Tables(spark, data_dir).harvests
    path = new_output_path(spark, "harvest_load_profiles")
    load = F.year("created_date")
    # A folder for each load: profiling a further one leaves the others alone.
    load_profiles.profile_loads(harvests, load).withColumn("of", F.col("load")).write.partitionBy("of").parquet(path)
    stored = spark.read.parquet(path).drop("of")
    return load_profiles.readable(stored.unionByName(load_profiles.merged(stored)))


# ---- migration -------------------------------------------------------------------

def migrate_harvests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check legacy keys, then write the migrated harvest table."""
    legacy = Tables(spark, data_dir).legacy_harvests
    migration.assert_unique_keys(legacy, "HarvestId")
    return write_table(migration.migrate_harvests(legacy), new_output_path(spark, "migrated_harvests"),
                       cluster_by=["harvest_id"])


def migrate_boundaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migrate_boundaries(Tables(spark, data_dir).farm_fields)


def reconcile_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``reconcile_rows_job``, joining only key ranges whose checksums differ."""
    t = Tables(spark, data_dir)
    src = migration.rename_legacy_harvests(t.legacy_harvests, recompute_yield=False)
    return hash_tree.reconcile_by_ranges(src, distinct_harvests(t.harvests), "harvest_id", HARVEST_COMPARE)


def overlapping_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of fields that claim the same land, to be settled before boundaries are migrated."""
    return overlaps.overlapping_fields(Tables(spark, data_dir).farm_fields)


def reconcile_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return migration.reconcile_counts({"harvests": t.legacy_harvests}, _domain(t))


HARVEST_COMPARE = ["field_id", "crop_type_id", "harvest_date", "quantity", "unit_type", "yield_bushels",
                   "moisture_content", "grade_code", "created_date"]


def reconcile_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    src = migration.rename_legacy_harvests(t.legacy_harvests, recompute_yield=False)
    # Dealt by key first, one shuffle serves both the removal of copies and the join.
    tgt = distinct_harvests(t.harvests.repartition("harvest_id"))
    return migration.reconcile_rows(src, tgt, ["harvest_id"], HARVEST_COMPARE)


def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    src = settlement.member_payments(migration.migrate_harvests(t.legacy_harvests), t.farm_fields,
                                     t.commodity_prices)
    tgt = settlement.member_payments(t.harvests, t.farm_fields, t.commodity_prices)
    cols = ["total_yield", "average_grade", "quality_multiplier", "crop_type_id", "price_per_bushel",
            "total_payment"]
    return migration.reconcile_rows(src, tgt, ["member_id", "settlement_year"], cols)


def reconcile_field_productivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    src = productivity.field_productivity(t.farm_fields, t.member_accounts, t.crop_types,
                                          migration.migrate_harvests(t.legacy_harvests))
    tgt = productivity.field_productivity(t.farm_fields, t.member_accounts, t.crop_types, t.harvests)
    cols = [c for c in productivity.FIELD_PRODUCTIVITY_COLUMNS if c != "field_id"]
    return migration.reconcile_rows(src, tgt, ["field_id"], cols)


# ---- change feed -----------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str):
    from coop_analytics.operators.changes import apply_feed

    t = Tables(spark, data_dir)
    return apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)


def assign_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from coop_analytics.operators.changes import IDENTITY_COLUMNS, assign_identity, key_floor

    t = Tables(spark, data_dir)
    feed = t.harvest_changes
    return assign_identity(feed, key_floor(t.harvests, feed)).select(*IDENTITY_COLUMNS)


def harvest_apply_changes_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the feed to the harvests and write the new table beside them.

    Rejected change rows go to a quarantine and audit rows to a log, both under
    ``root`` (by default a new folder). Statements that a log there already
    holds are left out, so applying them again changes nothing.
    """
    t = Tables(spark, data_dir)
    root = root or new_output_path(spark, "harvest_changes")
    changed = apply_new_statements(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types, root)
    return write_table(changed, new_output_path(spark, "harvests_changed"), cluster_by=["harvest_id"])


def change_feed_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).rejects()


def harvest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).audit()


def harvest_audit_with_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).audit(log_deletes=True)


def audit_column_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who changed which value of which harvest, when, from what to what."""
    return _feed(spark, data_dir).column_changes()


def audit_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from coop_analytics.operators.changes import replay_audit

    t = Tables(spark, data_dir)
    log = write_table(_feed(spark, data_dir).audit(log_deletes=True), new_output_path(spark, "audit_log_full"))
    return replay_audit(t.harvests, log)


def audit_log_compaction_job(spark: SparkSession, data_dir: str, statement_id: int | None = None) -> DataFrame:
    """The full audit log pruned up to a statement (by default the middle of the feed's range)."""
    from coop_analytics.operators.changes import compact_audit

    s = statement_id if statement_id is not None else middle_statement(spark, data_dir)
    return compact_audit(_feed(spark, data_dir).audit(log_deletes=True), s)


def middle_statement(spark: SparkSession, data_dir: str) -> int:
    lo, hi = Tables(spark, data_dir).harvest_changes.agg(F.min("statement_id"), F.max("statement_id")).first()
    return (lo + hi) // 2 if lo is not None else 0


def harvest_as_of_job(spark: SparkSession, data_dir: str, statement_id: int | None = None) -> DataFrame:
    """The table after statement ``statement_id`` (by default the middle of the feed's range)."""
    s = statement_id if statement_id is not None else middle_statement(spark, data_dir)
    return _feed(spark, data_dir).snapshot(up_to_statement=s)


def reconcile_checksums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the legacy harvest export (stored yields) and the harvest table (each id once)."""
    t = Tables(spark, data_dir)
    src = migration.rename_legacy_harvests(t.legacy_harvests, recompute_yield=False)
    tgt = distinct_harvests(t.harvests)
    return migration.reconcile_checksums({"harvests": (src, tgt)}, {"harvests": HARVESTS.column_names})
