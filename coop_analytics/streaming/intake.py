"""Streaming intake: harvest files, the productivity report, latest prices and
reorder alerts, each kept current as files arrive.

All run as file-source streams with a checkpoint in shared storage and can be
run continuously or with ``available_now`` (process what has arrived, stop).
A batch that runs again after a failure replaces what it wrote (see ``batches``),
or the file sink's own log makes its rows count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType

from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.inventory import reorder_report
from coop_analytics.operators.loads import harvest_load
from coop_analytics.operators.prices import QUOTE_COLUMNS, latest_prices
from coop_analytics.operators.productivity import field_report
from coop_analytics.schema import COMMODITY_PRICES, FERTILIZER_STOCK, HARVESTS
from coop_analytics.streaming.batches import create, read_batches, write_batch


REJECTED = HARVESTS.schema.add("reasons", ArrayType(StringType()))
QUOTES = StructType([f for f in COMMODITY_PRICES.schema if f.name in QUOTE_COLUMNS])
TOTALS = (StructType().add("field_id", "long").add("total_yield", "decimal(38,2)").add("harvest_count", "long")
          .add("last_harvest_date", "date"))


def _reader(spark: SparkSession, schema, max_files: int | None):
    r = spark.readStream.schema(schema)
    return r.option("maxFilesPerTrigger", max_files) if max_files else r


def _start(df: DataFrame, checkpoint: str, available_now: bool, fn=None, sink_path: str | None = None,
           mode: str = "append") -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w
    if fn is not None:
        return w.foreachBatch(fn).start()
    return w.format("parquet").start(sink_path)


# ---- harvest intake ----------------------------------------------------------------

def start_harvest_intake(spark: SparkSession, harvest_dir: str, fields: DataFrame, crops: DataFrame,
                         root: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Load harvest files into ``<root>/harvests`` with rejects in ``<root>/quarantine``.

    Each harvest_id is admitted once (Spark's streaming deduplication keeps the
    seen keys in the checkpointed state store), so a repeat arriving in a later
    batch adds nothing and is not quarantined.
    """
    table, quarantine = os.path.join(root, "harvests"), os.path.join(root, "quarantine")
    create(spark, table, HARVESTS.schema)
    create(spark, quarantine, REJECTED)
    stream = _reader(spark, HARVESTS.schema, max_files_per_trigger).parquet(harvest_dir)
    fresh = stream.dropDuplicates(["harvest_id"])

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept for both writes, so that the stream's deduplication runs once.
        batch = batch.persist()
        try:
            res = harvest_load(batch, fields, crops)
            write_batch(res.accepted, table, batch_id)
            write_batch(res.rejected, quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(fresh, os.path.join(root, "_checkpoint"), available_now, fn=load_batch)


def read_intake(spark: SparkSession, root: str) -> DataFrame:
    """The harvest table so far."""
    return read_batches(spark, os.path.join(root, "harvests"), HARVESTS.schema).drop("batch_id")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Rejected harvests so far, each with every reason."""
    return read_batches(spark, os.path.join(root, "quarantine"), REJECTED).drop("batch_id")


# ---- field productivity ------------------------------------------------------------

def start_field_productivity(spark: SparkSession, harvest_dir: str, root: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep per-field harvest totals current in ``<root>/field_totals``.

    New harvest ids (deduplicated across batches by the stream's state) are
    aggregated per field, and each batch adds its totals of the fields it touches.
    ``field_productivity_view`` sums them up and joins the field, member and crop tables.
    """
    totals = os.path.join(root, "field_totals")
    create(spark, totals, TOTALS)
    stream = _reader(spark, HARVESTS.schema, max_files_per_trigger).parquet(harvest_dir)
    fresh = stream.dropDuplicates(["harvest_id"])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("field_id").agg(
            F.sum(yield_bushels(F.col("quantity"), F.col("unit_type"))).cast("decimal(38,2)").alias("total_yield"),
            F.count(F.lit(1)).alias("harvest_count"),
            F.max("harvest_date").alias("last_harvest_date"),
        ), totals, batch_id)

    return _start(fresh, os.path.join(root, "_checkpoint"), available_now, fn=add_batch)


def field_productivity_view(spark: SparkSession, root: str, fields: DataFrame, members: DataFrame,
                            crops: DataFrame) -> DataFrame:
    """The productivity report over all batches so far."""
    totals = read_batches(spark, os.path.join(root, "field_totals"), TOTALS).groupBy("field_id").agg(
        F.sum("total_yield").cast("decimal(38,2)").alias("total_yield"), F.sum("harvest_count").alias("harvest_count"),
        F.max("last_harvest_date").alias("last_harvest_date"))
    return field_report(fields, members, crops, totals)


# ---- latest prices -----------------------------------------------------------------

def start_latest_prices(spark: SparkSession, price_dir: str, root: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each batch's own latest quotes of every crop in ``<root>/latest``, whatever order dates arrive in.

    A quote older than its crop's latest date in one batch can never become
    latest again, so the kept quotes hold every one that matters.
    """
    latest = os.path.join(root, "latest")
    create(spark, latest, QUOTES)
    stream = _reader(spark, COMMODITY_PRICES.schema, max_files_per_trigger).parquet(price_dir)
    return _start(stream, os.path.join(root, "_checkpoint"), available_now,
                  fn=lambda batch, batch_id: write_batch(latest_prices(batch), latest, batch_id))


def read_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each crop's latest quotes so far. A quote delivered again keeps its price_id and counts once."""
    kept = read_batches(spark, os.path.join(root, "latest"), QUOTES).drop("batch_id")
    return latest_prices(kept.dropDuplicates(["price_id"]))


# ---- reorder alerts ----------------------------------------------------------------

def start_reorder_alerts(spark: SparkSession, stock_dir: str, root: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append an alert to ``<root>/alerts`` for each stock item at or below its
    reorder level, when it first gets there. Alerts are deduplicated across batches by the stream's state,
    and the file sink's commit log makes each batch's alerts appear once."""
    stream = _reader(spark, FERTILIZER_STOCK.schema, max_files_per_trigger).parquet(stock_dir)
    alerts = reorder_report(stream).dropDuplicates(["stock_id"])
    return _start(alerts, os.path.join(root, "_checkpoint"), available_now,
                  sink_path=os.path.join(root, "alerts"))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "alerts"))
