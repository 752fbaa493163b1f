"""Harvests and fields stored for reporting.

Both tables are dealt into the same number of buckets by field_id, so joining them
moves no rows, and a lookup by field reads one bucket. Within a bucket, harvests lie along a
space-filling curve (Z-order) over field and date: neighbours in a file are close in
both, so a lookup by either alone skips most of the file by its statistics. A
field with very many harvests is spread over several files of its bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests
from coop_analytics.schema import FARM_FIELDS, HARVESTS
from coop_analytics.session import new_output_path

ROWS_PER_BUCKET = 4_000_000
ROWS_PER_GROUP = 100_000
#: Parts of about equally many rows that fields and dates are each cut into.
SLOTS = 64
REPORT_COLUMNS = ["harvest_id", "field_id", "member_id", "field_name", "acreage", "soil_type", "crop_type_id", "harvest_date",
                  "quantity", "unit_type", "yield_bushels", "moisture_content", "grade_code"]


def place(value: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are not above ``value``, with a zero bit before each bit; 0 for NULL.

    Two such numbers, one shifted by a bit, add up to a place on the curve.
    """
    if not bounds:
        return F.lit(sum((first >> i & 1) << 2 * i for i in range(SLOTS.bit_length())))
    half = len(bounds) // 2
    return F.when(value >= F.lit(bounds[half]), place(value, bounds[half + 1:], first + half + 1)).otherwise(
        place(value, bounds[:half], first))


def store(harvests: DataFrame, fields: DataFrame, buckets: int | None = None, rows_per_group: int = ROWS_PER_GROUP,
          schema: str | None = None) -> str:
    """Write both tables and return the name of the schema that holds them as ``harvests`` and ``fields``.

    By default a new schema is made, and the number of buckets follows the number of harvests.
    """
    spark = harvests.sparkSession
    schema = schema or f"harvest_reports_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{new_output_path(spark, schema)}'")
    rows = distinct_harvests(harvests).withColumn("yield_bushels", yield_bushels(F.col("quantity"), F.col("unit_type")))
    day = F.unix_date("harvest_date")
    cuts = F.array(*[F.lit(i / SLOTS) for i in range(1, SLOTS)])
    n, *bounds = harvests.agg(F.count(F.lit(1)), *[F.percentile_approx(c, cuts) for c in (F.col("field_id"), day)]).first()
    buckets = buckets or max(8, -(-n // ROWS_PER_BUCKET))
    by_field, by_day = (place(c, sorted(set(b or []))) for c, b in zip((F.col("field_id"), day), bounds))
    curve = 2 * by_field + by_day
    # The hash that decides a row's bucket; rows of one bucket that lie close on the curve come to one task.
    bucket = F.pmod(F.hash("field_id"), F.lit(buckets))
    placed = rows.select(*HARVESTS.column_names, curve.alias("curve")).repartitionByRange(bucket, "curve")
    placed.write.bucketBy(buckets, "field_id").sortBy("curve").option(
        "parquet.block.row.count.limit", rows_per_group).saveAsTable(f"{schema}.harvests")
    fields.select(*FARM_FIELDS.column_names).repartition(buckets, "field_id").write.bucketBy(
        buckets, "field_id").sortBy("field_id").saveAsTable(f"{schema}.fields")
    return schema


def stored_harvests(spark: SparkSession, schema: str) -> DataFrame:
    """All stored harvests; a condition on field_id or harvest_date skips most of them."""
    return spark.table(f"{schema}.harvests").select(*HARVESTS.column_names)


def report(spark: SparkSession, schema: str) -> DataFrame:
    """Stored harvests on known fields, each with its field."""
    fields = spark.table(f"{schema}.fields").select("field_id", "member_id", "field_name", "acreage", "soil_type")
    return stored_harvests(spark, schema).join(fields, "field_id").select(*REPORT_COLUMNS)
