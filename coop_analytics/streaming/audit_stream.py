"""Streaming replacement of the harvest audit trigger.

The change feed is read as a stream of files. Each batch is applied as the batch job
applies a whole feed, to the current rows of the harvests it touches: those of the
starting table, replaced by what earlier batches made of them. The large table is only
searched for these harvests. Every batch's outcomes go to a partition of their own, from
which the audit log, the quarantine and the current table are read.

Statements must arrive complete and in statement_id order. Rows of statements that an
earlier batch had are delivered again and count once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from coop_analytics.operators.changes import apply_feed, audit_entries, replay_audit, to_json_image
from coop_analytics.schema import HARVEST_CHANGES
from coop_analytics.streaming.batches import create, read_batches, write_batch

#: Every change row with the reason for refusing it, or with the row's images as in the audit log.
OUTCOMES = StructType([*HARVEST_CHANGES.schema.fields, StructField("reason", StringType()),
                       StructField("old_value", StringType()), StructField("new_value", StringType())])


@dataclass
class AuditStreamPaths:
    """Where the stream keeps its outputs and checkpoint (shared storage)."""

    root: str

    @property
    def outcomes(self) -> str:
        return os.path.join(self.root, "outcomes")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def start_audit_stream(spark: SparkSession, changes_dir: str, start_snapshot: DataFrame, fields: DataFrame,
                       crops: DataFrame, paths: AuditStreamPaths, id_floor: int,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the stream over the change files in ``changes_dir``.

    ``id_floor`` is the id after which keyless inserts are numbered; no harvest and
    no change may have a greater one. ``start_snapshot`` is the table before the first batch, also after a restart.
    ``after_batch(entries, batch_id)`` gets each batch's entries of the full audit log; a batch
    that failed is passed on again.
    """
    reader = spark.readStream.schema(HARVEST_CHANGES.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    create(spark, paths.outcomes, OUTCOMES)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, paths.outcomes, OUTCOMES).where(F.col("batch_id") < batch_id)
        last_statement, last_id = earlier.agg(F.max("statement_id"), F.max("harvest_id")).first()
        fresh = batch if last_statement is None else batch.where(F.col("statement_id") > last_statement)
        touched = fresh.select("harvest_id").distinct()
        log = audit_entries(earlier.where("reason IS NULL").join(touched, "harvest_id", "left_semi"))
        current = replay_audit(start_snapshot.join(touched, "harvest_id", "left_semi"), log)
        fed = apply_feed(current, fresh, fields, crops, floor=max(id_floor, last_id or 0))
        outcomes = fed.changes.where("applied OR reason IS NOT NULL").withColumns(
            {"old_value": to_json_image(F.col("old_image")), "new_value": to_json_image(F.col("new_image"))})
        write_batch(outcomes.select(*OUTCOMES.names), paths.outcomes, batch_id)
        if after_batch:
            after_batch(read_audit_log(spark, paths, log_deletes=True, batch_id=batch_id), batch_id)

    writer = reader.parquet(changes_dir).writeStream.foreachBatch(apply_batch).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_audit_log(spark: SparkSession, paths: AuditStreamPaths, log_deletes: bool = False,
                   batch_id: int | None = None) -> DataFrame:
    """The log's entries so far, or those of one batch. The original trigger never logged deletes."""
    rows = read_batches(spark, paths.outcomes, OUTCOMES).where("reason IS NULL" if log_deletes else "reason IS NULL AND op <> 'DELETE'")
    return audit_entries(rows if batch_id is None else rows.where(F.col("batch_id") == batch_id))


def read_quarantine(spark: SparkSession, paths: AuditStreamPaths) -> DataFrame:
    """Rejected change rows, each with its reason."""
    return read_batches(spark, paths.outcomes, OUTCOMES).where("reason IS NOT NULL").select(*HARVEST_CHANGES.column_names, "reason")


def read_latest_snapshot(spark: SparkSession, paths: AuditStreamPaths, start: DataFrame) -> DataFrame:
    """The harvest table that began as ``start``, after all batches so far: each changed harvest's last row."""
    return replay_audit(start, read_audit_log(spark, paths, log_deletes=True))
