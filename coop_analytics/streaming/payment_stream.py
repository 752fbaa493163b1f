"""Member payments kept current while the harvest change feed streams in.

The sums that payments are made from start with those of the harvest table. Each
batch of changes adds what it changes of them, in a partition of its own, and
settles the members it touches anew from their sums. A member's rows of the latest batch that
touched it count; the dominant crop spans all years, so they cover all of them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coop_analytics.operators.changes import from_json_image
from coop_analytics.operators.settlement import PAYMENT_COLUMNS, added_up, crop_year_changes, member_crop_year, payments_from
from coop_analytics.streaming.audit_stream import AuditStreamPaths, start_audit_stream
from coop_analytics.streaming.batches import create, read_batches, write_batch

START = -1
SUMS = (StructType().add("member_id", "long").add("settlement_year", "integer").add("crop_type_id", "long")
        .add("total_yield", "decimal(22,2)").add("harvest_count", "long").add("grade_sum", "long").add("grade_count", "long"))
#: A member without harvests has one row, with a NULL year, in the batch that took the last of them.
PAYMENTS = (StructType().add("member_id", "long").add("settlement_year", "integer").add("total_yield", "decimal(12,2)")
            .add("average_grade", "decimal(5,2)").add("quality_multiplier", "decimal(5,3)").add("crop_type_id", "long")
            .add("price_per_bushel", "decimal(19,4)").add("total_payment", "decimal(19,4)"))


@dataclass
class PaymentStreamPaths(AuditStreamPaths):
    """The audit stream's folders, and those of the sums and payments."""

    @property
    def sums(self) -> str:
        return os.path.join(self.root, "member_crop_years")

    @property
    def payments(self) -> str:
        return os.path.join(self.root, "member_payments")


def start_payment_stream(spark: SparkSession, changes_dir: str, start_snapshot: DataFrame, fields: DataFrame, crops: DataFrame,
                         prices: DataFrame, paths: PaymentStreamPaths, id_floor: int, **options) -> StreamingQuery:
    """Settle ``start_snapshot``, then keep the payments current; see ``start_audit_stream`` for the feed and ``options``."""
    create(spark, paths.sums, SUMS)
    create(spark, paths.payments, PAYMENTS)
    if read_batches(spark, paths.payments, PAYMENTS).isEmpty():
        write_batch(member_crop_year(start_snapshot, fields).select(*SUMS.names), paths.sums, START)
        write_batch(payments_from(_sums(spark, paths, START), prices), paths.payments, START)

    def settle(entries: DataFrame, batch_id: int) -> None:
        images = entries.select(F.explode(F.array(
            F.struct(F.lit(-1).alias("sign"), from_json_image(F.col("old_value")).alias("row")),
            F.struct(F.lit(1).alias("sign"), from_json_image(F.col("new_value")).alias("row")))).alias("side"))
        images = images.where("side.row IS NOT NULL").select("side.sign", "side.row.*")
        write_batch(crop_year_changes(images, fields).select(*SUMS.names), paths.sums, batch_id)
        touched = read_batches(spark, paths.sums, SUMS).where(F.col("batch_id") == batch_id).select("member_id").distinct()
        settled = payments_from(_sums(spark, paths, batch_id).join(touched, "member_id", "left_semi"), prices)
        rows = touched.join(settled, "member_id", "left").select(*PAYMENT_COLUMNS)
        write_batch(rows, paths.payments, batch_id)

    return start_audit_stream(spark, changes_dir, start_snapshot, fields, crops, paths, id_floor, after_batch=settle, **options)


def _sums(spark: SparkSession, paths: PaymentStreamPaths, up_to: int) -> DataFrame:
    return added_up(read_batches(spark, paths.sums, SUMS).where(F.col("batch_id") <= up_to))


def read_payments(spark: SparkSession, paths: PaymentStreamPaths) -> DataFrame:
    """The payments of all members after the batches so far."""
    rows = read_batches(spark, paths.payments, PAYMENTS)
    latest = rows.groupBy("member_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["member_id", "batch_id"], "left_semi").where("settlement_year IS NOT NULL").select(*PAYMENT_COLUMNS)
