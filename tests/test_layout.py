"""Clustered harvest writes: year folders, ordered files, rows unchanged."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from coop_analytics.plans import batch
from coop_analytics.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of


def test_clustered_write_layout(spark, data_root):
    d = os.path.join(data_root, "odd")
    written = batch.harvest_clustered_write_job(spark, d)
    assert written.schema == Tables(spark, d).harvests.schema
    assert_same_rows(rows_of(written), rows_of(Tables(spark, d).harvests))

    files = written.withColumn("file", F.input_file_name())
    folders = files.select(
        F.regexp_extract("file", r"year=([^/]+)/", 1).alias("folder"),
        F.coalesce(F.year("harvest_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).alias("year"))
    assert folders.where(F.col("folder") != F.col("year")).count() == 0
    assert folders.where(F.col("year") == "__HIVE_DEFAULT_PARTITION__").count() == \
        Tables(spark, d).harvests.where("harvest_date IS NULL").count()

    # Within a file, rows are in (field_id, harvest_date) order.
    ordered = files.withColumn("pos", F.monotonically_increasing_id()).withColumn(
        "prev_field", F.lag("field_id").over(Window.partitionBy("file").orderBy("pos"))).withColumn(
        "prev_date", F.lag("harvest_date").over(Window.partitionBy("file").orderBy("pos")))
    out_of_order = ordered.where(
        (F.col("prev_field") > F.col("field_id"))
        | ((F.col("prev_field") == F.col("field_id")) & (F.col("prev_date") > F.col("harvest_date"))))
    assert out_of_order.count() == 0
