"""Migrating the legacy harvest export and reconciling source with target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from coop_analytics.functions.units import yield_bushels
from coop_analytics.functions.wkt import boundary_status
from coop_analytics.schema import HARVESTS, TableSpec, legacy_name

# Legacy PascalCase column of each target harvest column.
LEGACY_HARVEST_NAMES = {
    "harvest_id": "HarvestId",
    "field_id": "FieldId",
    "crop_type_id": "CropTypeId",
    "harvest_date": "HarvestDate",
    "quantity": "Quantity",
    "unit_type": "UnitType",
    "yield_bushels": "YieldBushels",
    "moisture_content": "MoistureContent",
    "grade_code": "GradeCode",
    "created_date": "CreatedDate",
}


def rename_legacy(legacy: DataFrame, spec: TableSpec) -> DataFrame:
    """The legacy export of a table in target names, types and column order, values as stored."""
    return legacy.select(*[F.col(legacy_name(c.name)).cast(c.dtype).alias(c.name) for c in spec.columns])


def rename_legacy_harvests(legacy: DataFrame, recompute_yield: bool = True) -> DataFrame:
    """Legacy export in target names, types and column order.

    With ``recompute_yield`` the stored column is regenerated from quantity and
    unit; otherwise the legacy YieldBushels is carried over.
    """
    cols = []
    for c in HARVESTS.columns:
        if c.name == "yield_bushels" and recompute_yield:
            cols.append(yield_bushels(F.col("Quantity"), F.col("UnitType")).alias("yield_bushels"))
        else:
            cols.append(F.col(LEGACY_HARVEST_NAMES[c.name]).cast(c.dtype).alias(c.name))
    return legacy.select(*cols)


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or repeated, with their row counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1)))


def assert_unique_keys(df: DataFrame, key: str) -> None:
    """Raise before a write when a key is NULL or repeated (reads at most one problem row)."""
    bad = key_problems(df, key).limit(1).collect()
    if bad:
        raise ValueError(f"{key} must be unique and not NULL; first problem: {bad[0].asDict()}")


def migrate_harvests(legacy: DataFrame) -> DataFrame:
    """Legacy harvests as the target table: snake_case, widened keys, target order,
    yield regenerated; legacy keys are kept."""
    return rename_legacy_harvests(legacy, recompute_yield=True)


def migrate_boundaries(fields: DataFrame) -> DataFrame:
    """Boundaries as stored, flagged 'polygon', 'not_polygon' or 'missing'."""
    return fields.select("field_id", "gps_boundary", boundary_status(F.col("gps_boundary")).alias("boundary_status"))


def hold_polygons(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``fields`` with NULL for boundaries that are no polygon, and those boundaries by field_id."""
    status = boundary_status(F.col("gps_boundary"))
    aside = fields.where(status == F.lit("not_polygon")).select("field_id", "gps_boundary")
    return fields.withColumn("gps_boundary", F.when(status == F.lit("polygon"), F.col("gps_boundary"))), aside


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast(LongType()).alias("n")).select(F.lit(name).alias("table_name"), "n")


def reconcile_counts(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Row counts side by side for every table name on either side."""
    from functools import reduce

    spark_side = next(iter({**source, **target}.values())).sparkSession
    empty = spark_side.createDataFrame([], "table_name string, n bigint")
    src = reduce(DataFrame.unionByName, [_count(df, n) for n, df in source.items()], empty)
    tgt = reduce(DataFrame.unionByName, [_count(df, n) for n, df in target.items()], empty)
    joined = src.withColumnRenamed("n", "source_rows").join(
        tgt.withColumnRenamed("n", "target_rows"), "table_name", "full")
    status = (F.when(F.col("source_rows").isNull(), F.lit("missing_in_source"))
              .when(F.col("target_rows").isNull(), F.lit("missing_in_target"))
              .when(F.col("source_rows") == F.col("target_rows"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select("table_name", "source_rows", "target_rows", status.alias("status"))


def reconcile_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Keyed diff: 'missing' (source only), 'extra' (target only) or 'changed'
    with the differing columns in ascending order; equal keys give no row.

    Values compare NULL-safely, decimals by value and strings exactly.
    """
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in columns]).withColumn("_in_s", F.lit(True))
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in columns]).withColumn("_in_t", F.lit(True))
    j = s.join(t, list(keys), "full")
    diffs = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull()))
    status = (F.when(F.col("_in_t").isNull(), F.lit("missing"))
              .when(F.col("_in_s").isNull(), F.lit("extra"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    out = j.select(*keys, status.alias("status"),
                   F.when(F.col("_in_s") & F.col("_in_t"), diffs).alias("changed_columns"))
    return out.where(F.col("status").isNotNull())


def fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count and an order-independent sum of 64-bit row hashes, in one scan.

    Equal multisets of rows give equal fingerprints however the rows are
    partitioned or ordered; the sum is kept in decimal(38,0) so it cannot wrap.
    """
    h = F.xxhash64(*[F.col(c) for c in columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).cast(LongType()).alias("rows"),
                  F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")).cast("string").alias("fingerprint"))


def reconcile_checksums(pairs: dict[str, tuple[DataFrame, DataFrame]], columns: dict[str, Sequence[str]]
                        ) -> DataFrame:
    """Per table: source and target row counts and fingerprints, and 'match' or 'mismatch'."""
    from functools import reduce

    parts = []
    for name, (src, tgt) in pairs.items():
        cols = columns[name]
        s = fingerprint(src, cols).select(F.col("rows").alias("source_rows"),
                                           F.col("fingerprint").alias("source_fingerprint"))
        t = fingerprint(tgt, cols).select(F.col("rows").alias("target_rows"),
                                           F.col("fingerprint").alias("target_fingerprint"))
        both = s.unionByName(t, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ["source_rows", "source_fingerprint", "target_rows",
                                          "target_fingerprint"]])
        parts.append(both.select(F.lit(name).alias("table_name"), "source_rows", "target_rows",
                                 "source_fingerprint", "target_fingerprint"))
    out = reduce(DataFrame.unionByName, parts)
    same = (F.col("source_rows") == F.col("target_rows")) & (
        F.col("source_fingerprint") == F.col("target_fingerprint"))
    return out.withColumn("status", F.when(same, F.lit("match")).otherwise(F.lit("mismatch")))
