"""Field and member productivity reports.

The productivity view grouped by seven joined columns; here harvests are
aggregated to one row per field first and only then joined to fields,
members and crops. That is exact because each joined key is unique, and it
shuffles the fact table once instead of carrying field attributes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from coop_analytics.functions.decimals import checked_cast, trunc_div
from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import concat_name, distinct_harvests

FIELD_PRODUCTIVITY_COLUMNS = [
    "field_id",
    "field_name",
    "member_number",
    "member_name",
    "acreage",
    "current_crop",
    "total_yield",
    "yield_per_acre",
    "harvest_count",
    "last_harvest_date",
]


def harvests_by_field(harvests: DataFrame) -> DataFrame:
    """Per field: bushels of all years and crops, harvest count and last date."""
    h = distinct_harvests(harvests, ["harvest_id", "field_id", "harvest_date", "quantity", "unit_type"])
    return (
        h.select("field_id", "harvest_date", yield_bushels(F.col("quantity"), F.col("unit_type")).alias("y"))
        .groupBy("field_id")
        .agg(
            F.sum("y").alias("total_yield"),
            F.count(F.lit(1)).alias("harvest_count"),
            F.max("harvest_date").alias("last_harvest_date"),
        )
    )


def field_report(fields: DataFrame, members: DataFrame, crops: DataFrame, by_field: DataFrame) -> DataFrame:
    """Assemble the report from per-field harvest aggregates (see ``harvests_by_field``)."""
    m = members.select(
        "member_id", "member_number", concat_name(F.col("first_name"), F.col("last_name")).alias("member_name"))
    c = (crops.select(F.col("crop_type_id").alias("current_crop_id"),
                                       F.col("name").alias("current_crop")))
    f = fields.select("field_id", "member_id", "field_name", "acreage", "current_crop_id")
    joined = (
        f.join(m, "member_id", "inner")
        .join(c, "current_crop_id", "left")
        .join(by_field, "field_id", "left")
    )
    total = checked_cast(F.col("total_yield"), 22, 2, "total_yield")
    return joined.select(
        "field_id",
        "field_name",
        "member_number",
        "member_name",
        "acreage",
        "current_crop",
        total.alias("total_yield"),
        trunc_div(total, F.col("acreage"), 6).cast(DecimalType(38, 6)).alias("yield_per_acre"),
        F.coalesce(F.col("harvest_count"), F.lit(0)).cast(LongType()).alias("harvest_count"),
        "last_harvest_date",
    )


def field_productivity(fields: DataFrame, members: DataFrame, crops: DataFrame, harvests: DataFrame) -> DataFrame:
    """One row per field whose member exists: yield, yield per acre (truncated at
    6 places, NULL for zero acreage), harvest count and last harvest, all years."""
    return field_report(fields, members, crops, harvests_by_field(harvests))


def view_sample(report: DataFrame, n: int = 10) -> DataFrame:
    """The report's first ``n`` fields by id (a top-k, so only n rows leave each task)."""
    return report.orderBy("field_id").limit(n)


def member_productivity(fields: DataFrame, harvests: DataFrame) -> DataFrame:
    """Per member in the field table: fields, acreage, bushels and harvests."""
    per_member_fields = fields.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("field_count"),
        F.sum("acreage").alias("total_acreage"),
    )
    per_member_harvests = (
        harvests_by_field(harvests)
        .join(fields.select("field_id", "member_id"), "field_id", "inner")
        .groupBy("member_id")
        .agg(F.sum("total_yield").alias("total_yield"), F.sum("harvest_count").alias("harvest_count"))
    )
    out = per_member_fields.join(per_member_harvests, "member_id", "left")
    return out.select(
        "member_id",
        F.col("field_count").cast(LongType()).alias("field_count"),
        checked_cast(F.col("total_acreage"), 20, 2, "total_acreage").alias("total_acreage"),
        checked_cast(F.col("total_yield"), 22, 2, "total_yield").alias("total_yield"),
        F.coalesce(F.col("harvest_count"), F.lit(0)).cast(LongType()).alias("harvest_count"),
    )
