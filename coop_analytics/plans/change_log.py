"""Applying change feeds to a harvest table, with a log of what was applied.

Each feed adds one partition to the audit log and one to the quarantine, named by
its last statement. The largest such name says which statements are done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coop_analytics.operators.changes import apply_feed
from coop_analytics.schema import HARVEST_AUDIT_LOG, HARVEST_CHANGES
from coop_analytics.streaming.batches import create, read_batches, write_batch

REJECTED = HARVEST_CHANGES.schema.add("reason", "string")


def apply_new_statements(harvests: DataFrame, changes: DataFrame, fields: DataFrame, crops: DataFrame, root: str) -> DataFrame:
    """The table after those of ``changes`` whose statements are later than any that ``root`` has a log of.

    Writes their audit rows to ``root``/audit_log and rejected change rows to
    ``root``/quarantine. ``harvests`` is the table as the last feed left it.
    """
    spark, log, rejected = harvests.sparkSession, os.path.join(root, "audit_log"), os.path.join(root, "quarantine")
    done = os.path.join(root, "applied")
    for path, schema in ((log, HARVEST_AUDIT_LOG.schema), (rejected, REJECTED), (done, changes.select("statement_id").schema)):
        create(spark, path, schema)
    last = read_batches(spark, done, changes.select("statement_id").schema).agg(F.max("statement_id")).first()[0]
    new = changes if last is None else changes.where(F.col("statement_id") > last)
    fed = apply_feed(harvests, new, fields, crops)
    top = fed.changes.agg(F.max("statement_id").alias("statement_id"))
    name = top.first()[0]
    if name is not None:
        write_batch(fed.audit(), log, name)
        write_batch(fed.quarantine(), rejected, name)
        write_batch(top, done, name)
    return fed.snapshot()
