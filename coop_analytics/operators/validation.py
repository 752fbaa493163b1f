"""Constraint checks and migration validation.

Parquet tables enforce no keys, NOT NULL or lengths, so the checks return
their violations as DataFrames. Each table is scanned once per check: all
per-column counts are computed in one aggregate and then unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from coop_analytics.functions.units import unrounded_yield, yield_bushels
from coop_analytics.operators.common import distinct_harvests, sized
from coop_analytics.operators.loads import unknown_keys
from coop_analytics.schema import DOMAIN_TABLES, HARVESTS, TableSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _count_per_column(df: DataFrame, table: str, checks: list[tuple[str, F.Column]],
                      extra: dict[str, object] | None = None) -> DataFrame:
    """One scan counting rows matching each predicate, unpivoted to (table_name, column_name, issue_count)."""
    aggs = [F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)]
    wide = df.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").cast(LongType()).alias("issue_count"))
        for i, (name, _) in enumerate(checks)
    ]))
    out = wide.select(stack).select(F.lit(table).alias("table_name"), "column_name", "issue_count")
    for k, v in (extra or {}).items():
        out = out.withColumn(k, F.lit(v))
    return out


def check_not_null(tables: dict[str, DataFrame], specs=DOMAIN_TABLES) -> DataFrame:
    """NULL counts of every NOT NULL column, zero counts included."""
    parts = [
        _count_per_column(tables[s.name], s.name, [(c, F.col(c).isNull()) for c in s.not_null])
        for s in specs
    ]
    return _union(parts).select("table_name", "column_name", "issue_count")


def check_types(tables: dict[str, DataFrame], specs=DOMAIN_TABLES) -> DataFrame:
    """Counts of strings longer than their declared length (code points, spaces counted)."""
    parts = []
    for s in specs:
        checks = [(c, F.char_length(F.col(c)) > F.lit(n)) for c, n in s.lengths]
        counted = _count_per_column(tables[s.name], s.name, checks)
        lengths = s.lengths
        length_of = F.create_map(*[x for c, n in lengths for x in (F.lit(c), F.lit(n))])
        parts.append(counted.withColumn("max_length", length_of[F.col("column_name")].cast(IntegerType())))
    return _union(parts).select("table_name", "column_name", "max_length", "issue_count")


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast(StringType()).alias("key_value"),
            F.col("row_count").cast(LongType()).alias("row_count"),
        )
    )


def check_unique(tables: dict[str, DataFrame], specs=DOMAIN_TABLES) -> DataFrame:
    """Values of unique columns held by more than one stored row (exact compare)."""
    return _union([_duplicates(tables[s.name], s.name, c) for s in specs for c in s.unique])


def _fk_violations(tables: dict[str, DataFrame], spec: TableSpec) -> list[DataFrame]:
    out = []
    for fk in spec.foreign_keys:
        child = tables[spec.name].where(F.col(fk.column).isNotNull())
        missing = unknown_keys(child, fk.column, tables[fk.ref_table], fk.ref_column)
        bad = child.join(sized(missing), fk.column, "left_semi")
        out.append(bad.select(
            F.lit(fk.name).alias("constraint_name"),
            F.col(spec.key).cast(LongType()).alias("row_id"),
            F.col(fk.column).cast(LongType()).alias("missing_key"),
        ))
    return out


def check_foreign_keys(tables: dict[str, DataFrame], specs=DOMAIN_TABLES) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent; repeated rows once."""
    parts = [p for s in specs for p in _fk_violations(tables, s)]
    return _union(parts).distinct()


def row_counts(tables: dict[str, DataFrame], specs=DOMAIN_TABLES) -> DataFrame:
    """Stored row count of each table, repeats included."""
    parts = [tables[s.name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(s.name).alias("table_name"), F.col("row_count").cast(LongType()))
             for s in specs]
    return _union(parts)


def validate_generated(harvests: DataFrame, unrounded: bool = False) -> DataFrame:
    """Recompute each stored yield and mark PASS or FAIL; a NULL stored value fails.

    By default the check compares at the column's 2 places. ``unrounded=True``
    compares with the unrounded product, as the original migration check did.
    """
    h = distinct_harvests(harvests, ["harvest_id", "quantity", "unit_type", "yield_bushels"])
    calc = (unrounded_yield(F.col("quantity"), F.col("unit_type")) if unrounded
            else yield_bushels(F.col("quantity"), F.col("unit_type")))
    return h.withColumn("calculated_yield", calc).select(
        "harvest_id",
        "quantity",
        "unit_type",
        "yield_bushels",
        "calculated_yield",
        F.when(F.col("yield_bushels") == F.col("calculated_yield"), F.lit("PASS"))
        .otherwise(F.lit("FAIL")).alias("validation_status"),
    )


def _unmatched_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Number of child rows whose ``column`` matches no parent key (NULL counts as unmatched).

    Child rows are first counted per key value, so a value held by a third of
    the table travels as one row into the anti join.
    """
    per_value = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
    # Outer join plus NULL test keeps the join above the per-value counts.
    missing = per_value.join(keys, column, "left").where(F.col("_known").isNull())
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast(LongType()).alias("issue_count"))


def orphan_counts(fields: DataFrame, members: DataFrame, harvests: DataFrame) -> DataFrame:
    """Fields without a member and harvest rows without a field; zero counts kept."""
    of = _unmatched_rows(fields, "member_id", members, "member_id")
    oh = _unmatched_rows(harvests, "field_id", fields, "field_id")
    return of.select(F.lit("Orphaned fields (no member)").alias("check_name"), "issue_count").unionByName(
        oh.select(F.lit("Orphaned harvests (no field)").alias("check_name"), "issue_count"))


def _type_name(dtype) -> str:
    name = dtype.simpleString()
    return "decimal" if name.startswith("decimal") else name


def column_profile(df: DataFrame, spec: TableSpec = HARVESTS) -> DataFrame:
    """Declared types beside null counts and longest strings, in one scan."""
    aggs = []
    for i, c in enumerate(spec.columns):
        aggs.append(F.count_if(F.col(c.name).isNull()).alias(f"n{i}"))
        if isinstance(c.dtype, StringType):
            aggs.append(F.max(F.char_length(F.col(c.name))).alias(f"l{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(spec.columns):
        is_dec = _type_name(c.dtype) == "decimal"
        rows.append(F.struct(
            F.lit(i + 1).alias("ordinal_position"),
            F.lit(c.name).alias("column_name"),
            F.lit(_type_name(c.dtype)).alias("data_type"),
            F.lit(c.max_length).cast(IntegerType()).alias("character_maximum_length"),
            F.lit(c.dtype.precision if is_dec else None).cast(IntegerType()).alias("numeric_precision"),
            F.lit(c.dtype.scale if is_dec else None).cast(IntegerType()).alias("numeric_scale"),
            F.col(f"n{i}").cast(LongType()).alias("null_count"),
            (F.col(f"l{i}") if isinstance(c.dtype, StringType) else F.lit(None)).cast(IntegerType())
            .alias("observed_max_length"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def constraint_report(tables: dict[str, DataFrame], specs=DOMAIN_TABLES) -> DataFrame:
    """Every check in one report, zero counts included."""
    # NOT NULL and length counts of a table come from one scan of it.
    per_table = []
    for s in specs:
        checks = [(f"not_null|{c}", F.col(c).isNull()) for c in s.not_null]
        checks += [(f"length|{c}", F.char_length(F.col(c)) > F.lit(n)) for c, n in s.lengths]
        counted = _count_per_column(tables[s.name], s.name, checks)
        per_table.append(counted.select(
            "table_name",
            F.split(F.col("column_name"), r"\|")[0].alias("check_name"),
            F.split(F.col("column_name"), r"\|")[1].alias("column_name"),
            "issue_count"))
    scanned = _union(per_table)
    uq_parts = []
    for s in specs:
        df = tables[s.name]
        for c in s.unique:
            counts = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                      .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("issue_count")))
            uq_parts.append(counts.select(F.lit(s.name).alias("table_name"), F.lit("unique").alias("check_name"),
                                          F.lit(c).alias("column_name"),
                                          F.col("issue_count").cast(LongType())))
    fk_parts = []
    for s in specs:
        for fk in s.foreign_keys:
            child = tables[s.name].where(F.col(fk.column).isNotNull())
            n = _unmatched_rows(child, fk.column, tables[fk.ref_table], fk.ref_column)
            fk_parts.append(n.select(F.lit(s.name).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                                     F.lit(fk.name).alias("column_name"),
                                     F.col("issue_count").cast(LongType())))
    return _union([scanned, *uq_parts, *fk_parts])
