"""Money views of harvests and payments: market value by day, and a fixed sum split among members."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coop_analytics.functions.decimals import dlit, exact_product
from coop_analytics.functions.grades import int_div
from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests, sized
from coop_analytics.operators.scans import number_in_order

AVAILABLE = Decimal("1000000.00")


def quotes_on_days(days: DataFrame, prices: DataFrame) -> DataFrame:
    """For each (crop_type_id, harvest_date) of ``days`` the crop's latest quote on or before that day.

    Of several quotes on one day the one with the highest price_id counts. Days before
    the first quote are left out.
    """
    daily = prices.groupBy("crop_type_id", F.col("market_date").alias("day")).agg(
        F.max(F.struct("price_id", "market_date", "price_per_bushel")).alias("quote"))
    asked = days.where("harvest_date IS NOT NULL").select("crop_type_id", F.col("harvest_date").alias("day")).distinct()
    # A row for each day of a crop, quoted or asked for: as many as the calendar has, however many harvests there are.
    every = asked.withColumn("asked", F.lit(True)).join(daily, ["crop_type_id", "day"], "full")
    so_far = Window.partitionBy("crop_type_id").orderBy("day")
    known = every.withColumn("quote", F.last("quote", ignorenulls=True).over(so_far)).where("asked AND quote IS NOT NULL")
    return known.select("crop_type_id", F.col("day").alias("harvest_date"), "quote.*")


def harvest_market_value(harvests: DataFrame, prices: DataFrame) -> DataFrame:
    """Every harvest at its crop's latest price on the day it was harvested; NULL without such a quote."""
    rows = distinct_harvests(harvests, ["harvest_id", "crop_type_id", "harvest_date", "quantity", "unit_type"]).withColumn(
        "yield_bushels", yield_bushels(F.col("quantity"), F.col("unit_type")))
    quotes = sized(quotes_on_days(harvests.select("crop_type_id", "harvest_date"), prices))
    value = exact_product([(F.col("yield_bushels"), 2), (F.col("price_per_bushel"), 4)], 38, 4, "market_value")
    return rows.join(quotes, ["crop_type_id", "harvest_date"], "left").select(
        "harvest_id", "crop_type_id", "harvest_date", "yield_bushels", "price_id", "market_date", "price_per_bushel",
        value.alias("market_value"))


def prorated_payments(payments: DataFrame, available: Decimal = AVAILABLE) -> DataFrame:
    """Split ``available`` among each year's members in proportion to their payments, to the cent.

    Shares are rounded down; the cents that are left go to the largest remainders,
    the lower member_id first among equals. Members without a positive payment take no part.
    """
    cents = int(available * 100)
    if cents != available * 100 or cents < 0:
        raise ValueError("the money available has to be a whole number of cents, 0 or more")
    part = (F.col("total_payment") * dlit(10000)).cast("decimal(38,0)")
    rows = payments.where("total_payment > 0").select("member_id", "settlement_year", "total_payment", part.alias("part"))
    years = rows.groupBy("settlement_year").agg(F.sum("part").cast("decimal(38,0)").alias("whole"))
    exact = (F.col("part") * dlit(cents)).cast("decimal(38,0)")
    shared = rows.join(years, "settlement_year").withColumns({
        "cents": int_div(exact, F.col("whole")), "over": (exact % F.col("whole")).cast("decimal(38,0)")}).drop("part", "whole")
    # Numbered over all years at once, so that no year has to be sorted by a single task.
    numbered = sized(number_in_order(shared, [F.col("settlement_year"), F.col("over").desc(), F.col("member_id")], 0, "place"))
    left = numbered.groupBy("settlement_year").agg((F.lit(cents) - F.sum("cents") + F.min("place")).alias("until"))
    paid = F.col("cents") + F.when(F.col("place") < F.col("until"), 1).otherwise(0)
    return numbered.join(left, "settlement_year").select(
        "member_id", "settlement_year", "total_payment", (paid.cast("decimal(38,0)") * dlit("0.01")).cast("decimal(19,2)").alias("prorated_payment"))
