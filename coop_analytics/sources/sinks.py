"""Writing tables and reading them back.

Every written table goes to a new folder (see ``session.new_output_path``), so a
job never overwrites the table it read, and a rerun after a failure writes a
complete new copy instead of patching a half-written one. Reading the written
table back also cuts the lineage of long jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[tuple[str, Column]] = (),
                cluster_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table under ``df``'s schema.

    ``partition_by`` lists (name, expression) folder columns derived from the
    row (for example the harvest year); they are not part of the returned
    schema. ``cluster_by`` range-partitions and sorts the rows so that each
    file covers a narrow key range and readers skip files by their min/max
    statistics; range partitioning also splits a hot key over several files
    instead of sending it to one task.
    """
    out = df
    part_names = [n for n, _ in partition_by]
    for name, expr in partition_by:
        out = out.withColumn(name, expr)
    if cluster_by or part_names:
        keys = [*part_names, *cluster_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if part_names:
        writer = writer.partitionBy(*part_names)
    writer.parquet(path)
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` under ``df``'s schema and column order."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def year_partition(date_column: str, name: str = "year") -> tuple[str, Column]:
    """A folder column holding the calendar year; NULL dates get a folder of their own."""
    return name, F.year(F.col(date_column))
