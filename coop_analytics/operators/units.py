"""Unit conversion with caller-supplied factors per crop and unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coop_analytics.functions.decimals import checked_cast, round_div
from coop_analytics.functions.units import normalized_unit, standard_factor
from coop_analytics.operators.common import distinct_harvests

CONVERT_COLUMNS = ["harvest_id", "crop_type_id", "quantity", "unit_type", "bushels", "target_unit", "converted"]


def convert_units(harvests: DataFrame, factors: DataFrame, to_unit: str = "tonnes") -> DataFrame:
    """Bushels and ``to_unit`` quantities per distinct harvest.

    The factor of (crop, unit) comes from ``factors`` when it has that pair,
    otherwise from the standard bushel factors. bushels is rounded to 2 places,
    converted = bushels / target factor rounded to 4, both half away from zero.
    """
    f = (
        factors.select("crop_type_id", normalized_unit(F.col("unit")).alias("unit_key"), "bushels_per_unit")
        .dropDuplicates(["crop_type_id", "unit_key"]))
    h = distinct_harvests(harvests, ["harvest_id", "crop_type_id", "quantity", "unit_type"])
    target_key = normalized_unit(F.lit(to_unit))
    src = f.select("crop_type_id", "unit_key", F.col("bushels_per_unit").alias("src_factor"))
    tgt = f.where(F.col("unit_key") == target_key).select(
        "crop_type_id", F.col("bushels_per_unit").alias("tgt_factor"))
    joined = (
        h.withColumn("unit_key", normalized_unit(F.col("unit_type")))
        .join(src, ["crop_type_id", "unit_key"], "left")
        .join(tgt, "crop_type_id", "left")
    )
    src_factor = F.coalesce(F.col("src_factor"), standard_factor(F.col("unit_type")))
    tgt_factor = F.coalesce(F.col("tgt_factor"), standard_factor(F.lit(to_unit)))
    bushels = checked_cast(F.col("quantity") * src_factor, 18, 2, "bushels")
    return joined.select(
        "harvest_id",
        "crop_type_id",
        "quantity",
        "unit_type",
        bushels.alias("bushels"),
        F.lit(to_unit).alias("target_unit"),
        round_div(bushels, tgt_factor, 4, 18, "converted").alias("converted"),
    )
