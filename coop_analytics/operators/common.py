"""Building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coop_analytics.session import new_output_path
from coop_analytics.sources.sinks import write_table

def distinct_harvests(harvests: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each harvest_id once.

    Rows sharing a harvest_id are exact copies, so the distinct rows of any
    projection that includes harvest_id hold each harvest once. Only the needed
    columns enter the shuffle, and the hash aggregate behind ``distinct``
    already drops copies within each input partition before it.
    """
    cols = list(columns) if columns else harvests.columns
    if "harvest_id" not in cols:
        cols = ["harvest_id", *cols]
    return harvests.select(*cols).distinct()


def sized(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, for small results of large inputs that are joined to a large table.

    The planner knows the size of written files: it broadcasts them below its
    threshold and shuffles them above it. It overrates the size of a result that is still to be computed.
    """
    return write_table(df, new_output_path(df.sparkSession, "small_tables"))


def top_one(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order_by``; Spark limits each group
    before the window's shuffle so only candidate rows move."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def year_of(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c).cast("int")


def concat_name(first: Column, last: Column) -> Column:
    """first, one space, last; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)
