"""Column profiles of single loads that merge into one of the whole table.

A profile keeps, besides counts and extremes, two mergeable sketches for each column: a
HyperLogLog of its values and, for quantities, a KLL sketch of their distribution. The profile
of all loads comes from the stored ones; no row is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, TimestampNTZType

from coop_analytics.schema import HARVESTS, TableSpec

#: Standard error of distinct counts: 1.04 / sqrt(2 ** 14), or 0.8 %.
HLL_BITS = 14
#: Rank error of quantiles: below 0.2 % of the values.
KLL_SIZE = 1600
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
UNDATED, ALL = "undated", "all"
PROFILE_COLUMNS = ["load", "column_name", "row_count", "null_count", "min_value", "max_value", "distinct_count", *QUANTILES]


def value_text(value: Column, dtype) -> Column:
    """A value as text: plain numbers, ISO dates, and date-times with a space and six decimals."""
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(dtype, TimestampNTZType) else value.cast("string")


def _measured(dtype) -> bool:
    return isinstance(dtype, DecimalType)


def profile_loads(table: DataFrame, load: Column, spec: TableSpec = HARVESTS) -> DataFrame:
    """One row for each load and column, with counts, extremes and sketches, in one pass over ``table``.

    ``load`` names the load that a row came with; NULL makes it undated. Repeated rows count each.
    """
    aggregates = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(spec.columns):
        x = F.col(c.name)
        aggregates += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"low{i}"), F.max(x).alias(f"high{i}"),
                       F.hll_sketch_agg(F.when(x.isNotNull(), F.xxhash64(x)), F.lit(HLL_BITS)).alias(f"hll{i}")]
        if _measured(c.dtype):
            aggregates.append(F.kll_sketch_agg_double(x.cast("double"), F.lit(KLL_SIZE)).alias(f"kll{i}"))
    loads = table.groupBy(F.coalesce(load.cast("string"), F.lit(UNDATED)).alias("load")).agg(*aggregates)
    none = F.lit(None)
    rows = F.array(*[F.struct(
        F.lit(c.name).alias("column_name"), F.col("n").alias("row_count"), (F.col("n") - F.col(f"n{i}")).alias("null_count"),
        value_text(F.col(f"low{i}"), c.dtype).alias("min_value"), value_text(F.col(f"high{i}"), c.dtype).alias("max_value"),
        F.col(f"hll{i}").alias("hll"), (F.when(F.col(f"n{i}") > 0, F.col(f"kll{i}")) if _measured(c.dtype) else none.cast("binary")).alias("kll"))
        for i, c in enumerate(spec.columns)])
    return loads.select("load", F.explode(rows).alias("c")).select("load", "c.*")


def merged(profiles: DataFrame, spec: TableSpec = HARVESTS) -> DataFrame:
    """The profile of all loads together, from their stored profiles alone."""
    types = {c.name: c.dtype for c in spec.columns}
    numbers = [c for c, t in types.items() if not isinstance(t, (StringType, DateType, TimestampNTZType))]
    # Texts, dates and date-times sort as written; numbers sort by value.
    number = F.when(F.col("column_name").isin(numbers), F.col("min_value").cast("decimal(38,2)"))
    top = F.when(F.col("column_name").isin(numbers), F.col("max_value").cast("decimal(38,2)"))
    return profiles.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.min_by("min_value", F.when(F.col("min_value").isNotNull(), F.struct(number, "min_value"))).alias("min_value"),
        F.max_by("max_value", F.when(F.col("max_value").isNotNull(), F.struct(top, "max_value"))).alias("max_value"),
        F.hll_union_agg("hll").alias("hll"), F.when(F.count("kll") > 0, F.kll_merge_agg_double("kll")).alias("kll")).select(
        F.lit(ALL).alias("load"), "*")


def readable(profiles: DataFrame) -> DataFrame:
    """Profiles with distinct counts and quantiles read from their sketches."""
    quantiles = {name: F.when(F.col("kll").isNotNull(), F.kll_sketch_get_quantile_double("kll", F.lit(q))).cast("decimal(12,2)")
                 for name, q in QUANTILES.items()}
    return profiles.withColumns({"distinct_count": F.hll_sketch_estimate("hll"), **quantiles}).select(*PROFILE_COLUMNS)
