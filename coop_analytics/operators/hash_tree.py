"""Finding the differences of two large tables through checksums of nested key ranges.

Each table is summed up once into a checksum for every short range of keys. The
checksums of longer ranges come from those of the ranges within. Comparison starts at
the longest ranges and goes on only inside those that differ, so that in the end only
the rows of differing short ranges are read and joined. Summaries can be kept: tables that were
compared before need no new ones unless they changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coop_analytics.functions.grades import int_div
from coop_analytics.operators.common import sized
from coop_analytics.operators.migration import reconcile_rows

#: Keys in a shortest range, and ranges that make up the next longer one.
LEAF, FANOUT = 256, 64


def _range_of(key: Column, width: int) -> Column:
    return int_div(key - F.pmod(key, F.lit(width)), F.lit(width))


def summarize(table: DataFrame, key: str, columns: Sequence[str], leaf: int = LEAF) -> DataFrame:
    """(range, rows, checksum) of every range of ``leaf`` keys that has rows. The order of rows does not matter."""
    checksum = F.sum(F.xxhash64(key, *columns).cast("decimal(38,0)")).alias("checksum")
    return table.groupBy(_range_of(F.col(key), leaf).alias("range")).agg(F.count(F.lit(1)).alias("rows"), checksum)


def _longer(summary: DataFrame, width: int) -> DataFrame:
    return summary.groupBy(_range_of(F.col("range"), width).alias("range")).agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))


def differing_ranges(source: DataFrame, target: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The ranges whose summaries differ or that only one side has, found from the longest ranges down."""
    ends = source.select("range").union(target.select("range")).agg(F.min("range"), F.max("range")).first()
    widths = [1]
    while ends[0] is not None and (ends[1] - ends[0]) // widths[-1] > fanout:
        widths.append(widths[-1] * fanout)
    suspects = None
    for width in reversed(widths):
        sides = []
        for side in (source, target):
            if suspects is not None:
                above = _range_of(F.col("range"), width * fanout)
                side = side.join(suspects, above.eqNullSafe(F.col("suspect")), "left_semi")
            sides.append(_longer(side, width))
        s, t = sides
        both = s.join(t.withColumnsRenamed({"rows": "t_rows", "checksum": "t_checksum"}), "range", "full")
        differ = ~F.col("rows").eqNullSafe(F.col("t_rows")) | ~F.col("checksum").eqNullSafe(F.col("t_checksum"))
        suspects = sized(both.where(differ).select(F.col("range").alias("suspect")))
    return suspects.withColumnRenamed("suspect", "range")


def reconcile_by_ranges(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], leaf: int = LEAF) -> DataFrame:
    """The rows of ``reconcile_rows`` for tables with one whole-numbered key, joining only ranges that differ.

    Rows with a NULL key form a range of their own.
    """
    ranges = differing_ranges(*(sized(summarize(t, key, columns, leaf)) for t in (source, target)))

    def suspect(table: DataFrame) -> DataFrame:
        at = table.withColumn("_range", _range_of(F.col(key), leaf))
        return at.join(ranges, at["_range"].eqNullSafe(ranges["range"]), "left_semi").drop("_range")

    return reconcile_rows(suspect(source), suspect(target), [key], columns)
