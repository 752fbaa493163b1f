"""Reading the cooperative's tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coop_analytics.schema import ALL_TABLES, TableSpec


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one Parquet table each."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one table under its declared schema; nothing is inferred.

    Column pruning and filters written against the result reach the Parquet
    scan, so a query reading two columns of the fact table reads only those.
    """
    return spark.read.schema(spec.schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under its declared schema."""
    return read_table(spark, table_path(data_dir, name), ALL_TABLES[name])


class Tables:
    """Lazy access to every table of one data folder: ``Tables(spark, d).harvests``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        return load(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)
