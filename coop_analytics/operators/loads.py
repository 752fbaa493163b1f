"""Loading raw extracts into the cooperative's tables.

A database rejects a bad row through its constraints. A bulk load on Spark
instead splits its input: rows passing every rule are written to the table,
and rejected rows go to a quarantine with every reason that applies, so one
bad row never fails a load of millions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests, sized
from coop_analytics.operators.scans import number_in_order
from coop_analytics.schema import (
    COMMODITY_PRICES,
    CROP_TYPES,
    FARM_FIELDS,
    FERTILIZER_STOCK,
    HARVESTS,
    MEMBER_ACCOUNTS,
    MEMBER_SEED,
    TableSpec,
)

Rule = tuple[str, Column]
Stage = Callable[[DataFrame], DataFrame]


@dataclass
class LoadResult:
    accepted: DataFrame
    rejected: DataFrame  # the input columns plus ``reasons`` array<string>


def reasons_column(rules: Sequence[Rule]) -> Column:
    """Every reason whose predicate holds, ascending; empty when none."""
    flagged = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def split_by_rules(df: DataFrame, rules: Sequence[Rule], stage: Stage | None = None) -> LoadResult:
    """Rows passing all rules, and rejected rows with their reasons.

    ``stage`` stores the checked rows, so that a job which writes both parts
    checks every row once.
    """
    tagged = df.withColumn("reasons", reasons_column(rules))
    tagged = stage(tagged) if stage else tagged
    ok = F.size(F.col("reasons")) == 0
    return LoadResult(tagged.where(ok).drop("reasons"), tagged.where(~ok))


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    return [(f"null_{c}", F.col(c).isNull()) for c in columns]


def length_rules(spec: TableSpec, columns: Sequence[str] | None = None) -> list[Rule]:
    chosen = dict(spec.lengths)
    names = columns if columns is not None else list(chosen)
    return [(f"long_{c}", F.char_length(F.col(c)) > F.lit(chosen[c])) for c in names]


def unknown_keys(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that match no parent key.

    Works on distinct values (combined before the shuffle), so the rows of
    ``df`` are never shuffled against the parent table, however hot a key is.
    """
    keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    # An outer join plus a NULL test, not an anti join: the optimizer would push
    # an anti join below the distinct and compare every row instead of every value.
    return values.join(keys, column, "left").where(F.col("_known").isNull()).select(column)


def flag_known(df: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str,
               dimension: bool = False) -> DataFrame:
    """Add boolean ``flag``: True when ``column`` is NULL or matches a parent key.

    Rows are matched against the (normally small) set of unknown values, so that
    ``df`` stays where it is. For a ``dimension`` parent (a small table such as
    crops) they are matched against the parent keys directly.
    """
    if dimension:
        keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
        return df.join(keys, column, "left").withColumn(
            flag, F.col(column).isNull() | F.col("_known").isNotNull()).drop("_known")
    unknown = unknown_keys(df, column, parent, parent_column).withColumn("_unknown", F.lit(True))
    return df.join(sized(unknown), column, "left").withColumn(
        flag, F.col("_unknown").isNull()).drop("_unknown")


HARVEST_REQUIRED = ["field_id", "crop_type_id", "harvest_date", "quantity", "unit_type"]


def harvest_rules() -> list[Rule]:
    return [
        *not_null_rules(HARVEST_REQUIRED),
        ("long_unit_type", F.char_length(F.col("unit_type")) > 20),
        ("long_grade_code", F.char_length(F.col("grade_code")) > 10),
        ("unknown_field", ~F.col("_field_ok")),
        ("unknown_crop", ~F.col("_crop_ok")),
    ]


def check_harvests(harvests: DataFrame, fields: DataFrame, crops: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Distinct harvests split into loadable rows and rejects with reasons."""
    h = distinct_harvests(harvests)
    h = flag_known(h, "field_id", fields, "field_id", "_field_ok")
    h = flag_known(h, "crop_type_id", crops, "crop_type_id", "_crop_ok", dimension=True)
    res = split_by_rules(h, harvest_rules(), stage)
    return LoadResult(res.accepted.drop("_field_ok", "_crop_ok").select(*HARVESTS.column_names),
                      res.rejected.drop("_field_ok", "_crop_ok"))


def harvest_quarantine(harvests: DataFrame, fields: DataFrame, crops: DataFrame) -> DataFrame:
    """Harvests the table's constraints would reject, with every reason."""
    return check_harvests(harvests, fields, crops).rejected.select("harvest_id", "reasons")


def harvest_load(harvests: DataFrame, fields: DataFrame, crops: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Validated harvests, repeats collapsed, with yield_bushels computed on write."""
    res = check_harvests(harvests, fields, crops, stage)
    accepted = res.accepted.withColumn("yield_bushels", yield_bushels(F.col("quantity"), F.col("unit_type")))
    return LoadResult(accepted.select(*HARVESTS.column_names), res.rejected)


def member_load(members: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Members passing not-null and length checks; of rows sharing a member
    number (compared exactly) the smallest member_id is kept."""
    rules = [*not_null_rules(["member_number", "first_name", "last_name", "membership_date"]),
             *length_rules(MEMBER_ACCOUNTS)]
    first = split_by_rules(members, rules, stage)
    keeper = first.accepted.groupBy("member_number").agg(F.min("member_id").alias("_keep_id"))
    ranked = first.accepted.join(keeper, "member_number", "left")
    dup = F.col("member_id") != F.col("_keep_id")
    accepted = ranked.where(~dup).select(*MEMBER_ACCOUNTS.column_names)
    dups = ranked.where(dup).select(*MEMBER_ACCOUNTS.column_names).withColumn(
        "reasons", F.array(F.lit("duplicate_member_number")))
    return LoadResult(accepted, first.rejected.unionByName(dups))


def field_load(fields: DataFrame, members: DataFrame, crops: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Fields passing not-null, length and reference checks."""
    f = flag_known(fields, "member_id", members, "member_id", "_member_ok")
    f = flag_known(f, "current_crop_id", crops, "crop_type_id", "_crop_ok", dimension=True)
    rules = [*not_null_rules(["member_id", "field_name", "acreage"]),
             *length_rules(FARM_FIELDS, ["field_name", "soil_type", "irrigation_type"]),
             ("unknown_member", ~F.col("_member_ok")),
             ("unknown_crop", ~F.col("_crop_ok"))]
    res = split_by_rules(f, rules, stage)
    return LoadResult(res.accepted.select(*FARM_FIELDS.column_names),
                      res.rejected.drop("_member_ok", "_crop_ok"))


def price_load(prices: DataFrame, crops: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Quotes passing not-null, crop reference and length checks."""
    p = flag_known(prices, "crop_type_id", crops, "crop_type_id", "_crop_ok", dimension=True)
    rules = [*not_null_rules(["crop_type_id", "market_date", "price_per_bushel"]),
             ("unknown_crop", ~F.col("_crop_ok")),
             *length_rules(COMMODITY_PRICES, ["market_name"])]
    res = split_by_rules(p, rules, stage)
    return LoadResult(res.accepted.select(*COMMODITY_PRICES.column_names), res.rejected.drop("_crop_ok"))


def stock_load(stock: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Stock rows passing not-null and length checks; odd values are kept."""
    rules = [*not_null_rules(["product_name", "quantity_on_hand", "unit", "cost_per_unit"]),
             *length_rules(FERTILIZER_STOCK, ["product_name", "manufacturer_name", "unit"])]
    res = split_by_rules(stock, rules, stage)
    return LoadResult(res.accepted.select(*FERTILIZER_STOCK.column_names), res.rejected)


CROP_INSERT_COLUMNS = ["crop_type_id", "name", "growing_season", "days_to_maturity",
                       "min_temperature", "max_temperature", "water_requirement"]


def apply_defaults(df: DataFrame, spec: TableSpec, listed: Sequence[str], now: datetime | Column | None = None
                   ) -> DataFrame:
    """Fill the columns an insert omitted with their defaults.

    Only omitted columns are filled (never ``coalesce``): an explicit NULL in a
    listed column stays NULL. status defaults to 'Active'; created_date and
    modified_date to ``now`` (the session's local time when not given).
    """
    if isinstance(now, Column):
        ts = now
    elif now is not None:
        # Built from text so no time zone conversion can shift the local time.
        ts = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        ts = F.localtimestamp()
    defaults = {"status": F.lit("Active"), "created_date": ts, "modified_date": ts}
    cols = []
    for c in spec.columns:
        if c.name in listed:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.name in defaults:
            cols.append(defaults[c.name].cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def crop_load(crops: DataFrame, stage: Stage | None = None) -> LoadResult:
    """Crops passing not-null and length checks."""
    rules = [*not_null_rules(["name", "growing_season", "days_to_maturity"]),
             *length_rules(CROP_TYPES, ["name", "growing_season", "water_requirement"])]
    return split_by_rules(crops, rules, stage)


def crop_seed_load(crops: DataFrame, now: datetime | Column | None = None, floor: int = 0) -> LoadResult:
    """Seed crops from an insert listing crop_type_id to water_requirement.

    Rows without a crop_type_id column are numbered after ``floor``, in the
    order of their values.
    """
    listed = [c for c in CROP_INSERT_COLUMNS if c in crops.columns]
    res = crop_load(crops.select(*listed))
    accepted = res.accepted
    if "crop_type_id" not in listed:
        accepted = number_in_order(accepted, [F.col(c).asc_nulls_first() for c in listed], floor + 1, "crop_type_id")
    return LoadResult(apply_defaults(accepted, CROP_TYPES, CROP_INSERT_COLUMNS, now), res.rejected)


def member_seed_load(seed: DataFrame, members: DataFrame, now: datetime | Column | None = None) -> LoadResult:
    """New members without keys, numbered after the largest member_id in order of member_number.

    Exact copies count once. A member_number that ``members`` already holds is
    rejected, like rows that break a not-null or length rule.
    """
    taken = members.select("member_number").distinct().withColumn("_taken", F.lit(True))
    rules = [*not_null_rules(["member_number", "first_name", "last_name", "membership_date"]),
             *length_rules(MEMBER_ACCOUNTS, [c for c, _ in MEMBER_SEED.lengths]),
             ("taken_member_number", F.col("_taken"))]
    res = split_by_rules(seed.distinct().join(taken, "member_number", "left"), rules)
    floor = members.agg(F.max("member_id")).first()[0] or 0
    numbered = number_in_order(res.accepted.drop("_taken"), [F.col("member_number").asc()], floor + 1, "member_id")
    return LoadResult(apply_defaults(numbered, MEMBER_ACCOUNTS, ["member_id", *MEMBER_SEED.column_names], now),
                      res.rejected.drop("_taken"))


MEMBER_INSERT_COLUMNS = [c for c in MEMBER_ACCOUNTS.column_names
                         if c not in ("status", "created_date", "modified_date")]


def member_defaults(members: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Members inserted without status and timestamps, filled with defaults."""
    return apply_defaults(members, MEMBER_ACCOUNTS, MEMBER_INSERT_COLUMNS, now)
