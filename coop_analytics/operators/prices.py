"""Commodity price selections: latest quotes and year-end quotes.

Each is written as an aggregate to a small key table (one row per crop or
year) followed by a semi join back to the quotes. Unlike a window partitioned
by crop, the aggregate combines partial results before its shuffle, so a crop
holding most of the quotes does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coop_analytics.operators.common import year_of

QUOTE_COLUMNS = ["price_id", "crop_type_id", "market_date", "price_per_bushel"]
YEAR_PRICE_COLUMNS = ["settlement_year", "crop_type_id", "market_date", "price_id", "price_per_bushel"]


def latest_prices(prices: DataFrame) -> DataFrame:
    """Every quote on its crop's own latest market date; ties all kept."""
    q = prices.select(*QUOTE_COLUMNS)
    latest = q.groupBy("crop_type_id").agg(F.max("market_date").alias("market_date"))
    return q.join(latest, ["crop_type_id", "market_date"], "left_semi").select(*QUOTE_COLUMNS)


def _highest_id_per_year_crop(on_date: DataFrame) -> DataFrame:
    return (
        on_date.groupBy("settlement_year", "crop_type_id")
        .agg(
            F.max("market_date").alias("market_date"),
            F.max("price_id").alias("price_id"),
            F.max_by("price_per_bushel", "price_id").alias("price_per_bushel"),
        )
        .select(*YEAR_PRICE_COLUMNS)
    )


def year_end_prices(prices: DataFrame) -> DataFrame:
    """One quote per (year, crop) on the year's last market date over all crops.

    The last date is taken across every crop's quotes; a crop not quoted that
    day gets no row. Of several quotes that day the highest price_id wins.
    """
    q = prices.select(*QUOTE_COLUMNS).withColumn("settlement_year", year_of("market_date"))
    last_day = q.groupBy("settlement_year").agg(F.max("market_date").alias("market_date"))
    on_last = q.join(last_day, ["settlement_year", "market_date"], "left_semi")
    return _highest_id_per_year_crop(on_last)


def crop_year_end_prices(prices: DataFrame) -> DataFrame:
    """Each crop's own last quote of every calendar year; highest price_id on that date."""
    q = prices.select(*QUOTE_COLUMNS).withColumn("settlement_year", year_of("market_date"))
    last_day = q.groupBy("settlement_year", "crop_type_id").agg(F.max("market_date").alias("market_date"))
    on_last = q.join(last_day, ["settlement_year", "crop_type_id", "market_date"], "left_semi")
    return _highest_id_per_year_crop(on_last)
