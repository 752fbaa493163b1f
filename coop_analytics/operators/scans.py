"""Ordered per-key scans that stay parallel when one key is hot.

``last_before`` gives each row the last non-NULL value of a column among the
earlier rows of its key. A window partitioned by the key alone would put a
hot key's whole history in one task. Instead the history is cut into chunks
of ``chunk_width`` consecutive order values: each (key, chunk) is scanned by
its own window, a per-chunk summary is carried forward over the chunks of the
key, and the two are combined. Every group is then bounded by the chunk width
(or by the number of chunks), however many rows one key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coop_analytics.session import shared_dir

DEFAULT_CHUNK_WIDTH = 1 << 16


def last_before(df: DataFrame, key: str, order: str, tiebreak: str, value: Column, out: str,
                chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add column ``out``: the last non-NULL ``value`` strictly before each row
    of the same ``key``, ordering rows by (``order``, ``tiebreak``). ``order`` is
    an integer column (for example a statement id)."""
    chunked = df.withColumn("_chunk", F.call_function("div", F.col(order), F.lit(chunk_width)))
    chunked = chunked.withColumn("_val", value)
    within = (Window.partitionBy(key, "_chunk").orderBy(order, tiebreak)
              .rowsBetween(Window.unboundedPreceding, -1))
    chunked = chunked.withColumn("_local", F.last("_val", ignorenulls=True).over(within))
    ordering = F.when(F.col("_val").isNotNull(), F.struct(F.col(order), F.col(tiebreak)))
    summary = chunked.groupBy(key, "_chunk").agg(F.max_by("_val", ordering).alias("_chunk_last"))
    across = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", F.last("_chunk_last", ignorenulls=True).over(across)).drop(
        "_chunk_last")
    joined = chunked.join(carried, [key, "_chunk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_chunk", "_val", "_local", "_carry")


def number_in_order(df: DataFrame, order_by: Sequence[Column], start: int, out: str) -> DataFrame:
    """Consecutive integers ``start``, ``start + 1``, ... in a total order, without
    a single-task window.

    The rows are range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so the numbering reads one fixed partitioning. Each row's
    number is its partition's offset (a running sum over the per-partition
    counts, one row per partition) plus its position in the partition.
    """
    shared_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    numbered = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return numbered.withColumn(out, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long")).drop(
        "_pid", "_mono", "_pos", "_offset")
