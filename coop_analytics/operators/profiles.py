"""Profiles of stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coop_analytics.functions.units import RECOGNIZED_UNITS, normalized_unit, standard_factor
from coop_analytics.operators.common import distinct_harvests


def unit_type_profile(harvests: DataFrame) -> DataFrame:
    """Each stored unit spelling (exact; NULL is one group) with its normalised
    name, factor, whether it is recognised, and its distinct harvest count."""
    h = distinct_harvests(harvests, ["harvest_id", "unit_type"])
    counts = h.groupBy("unit_type").agg(F.count(F.lit(1)).alias("harvest_count"))
    norm = normalized_unit(F.col("unit_type"))
    return counts.select(
        "unit_type",
        norm.alias("normalized_unit"),
        standard_factor(F.col("unit_type")).alias("factor"),
        F.coalesce(norm.isin(*RECOGNIZED_UNITS), F.lit(False)).alias("recognized"),
        F.col("harvest_count").cast("bigint"),
    )
