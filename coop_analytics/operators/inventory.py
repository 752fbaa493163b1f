"""Fertilizer stock: items to reorder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coop_analytics.functions.decimals import checked_cast, exact_product

REORDER_COLUMNS = ["stock_id", "product_name", "shortfall", "reorder_cost"]


def reorder_report(stock: DataFrame) -> DataFrame:
    """Items at or below their reorder level, with shortfall and restock cost.

    A NULL reorder level never qualifies; negative stock does.
    """
    due = stock.where(F.col("reorder_level").isNotNull() & (F.col("quantity_on_hand") <= F.col("reorder_level")))
    shortfall = checked_cast(F.col("reorder_level") - F.col("quantity_on_hand"), 13, 2, "shortfall")
    return due.select(
        "stock_id",
        "product_name",
        shortfall.alias("shortfall"),
        exact_product([(shortfall, 2), (F.col("cost_per_unit"), 4)], 38, 4, "reorder_cost").alias("reorder_cost"),
    )
