"""Tables that micro-batches add to, each in a partition of its own.

A batch that runs again after a failure overwrites the partition it wrote before,
so its rows count once. Readers take all partitions together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make the table at ``path`` readable before its first batch; a table that exists stays as it is."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Make ``rows`` the batch's part of the table."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches, with ``batch_id`` as their last column."""
    return spark.read.schema(StructType([*schema.fields]).add("batch_id", "long")).parquet(path)
