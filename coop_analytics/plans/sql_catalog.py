"""SQL entry points: the tables under their target names, the yield function,
the productivity view and the two lookup procedures as SQL table functions.

After ``register(spark, data_dir)`` a SQL user can write, for example::

    SELECT calculate_yield_bushels(quantity, unit_type) FROM harvests;
    SELECT * FROM vw_field_productivity WHERE yield_per_acre > 40;
    SELECT * FROM optimal_rotation_for(42);
    SELECT * FROM member_payment_for(7, 2024);
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from coop_analytics.functions.units import STANDARD_FACTORS
from coop_analytics.operators import prices, rotation, settlement
from coop_analytics.schema import ALL_TABLES
from coop_analytics.session import new_output_path
from coop_analytics.sources.tables import Tables, table_path

# Target table name of each stored table.
TARGET_NAMES = {
    "crop_types": "crop_types",
    "member_accounts": "member_accounts",
    "farm_fields": "fields",
    "harvests": "harvests",
    "commodity_prices": "commodity_prices",
    "fertilizer_stock": "fertilizer_stock",
}


# Schema and name of each table in the target database.
QUALIFIED_NAMES = {
    "crop_types": "crop_management.crop_types",
    "member_accounts": "members.member_accounts",
    "farm_fields": "crop_management.fields",
    "harvests": "crop_management.harvests",
}


def yield_function_sql(head: str = "CREATE OR REPLACE TEMPORARY FUNCTION calculate_yield_bushels") -> str:
    cases = " ".join(f"WHEN '{unit}' THEN CAST({factor} AS DECIMAL(9,7))" for unit, factor in STANDARD_FACTORS)
    return (
        f"{head}(quantity DECIMAL(12,2), unit_type STRING) "
        "RETURNS DECIMAL(12,2) "
        f"RETURN CAST(quantity * CASE lower(rtrim(unit_type)) {cases} ELSE CAST(1 AS DECIMAL(9,7)) END "
        "AS DECIMAL(12,2))"
    )


FIELD_PRODUCTIVITY_SQL = """
WITH distinct_harvests AS (
    SELECT DISTINCT harvest_id, field_id, harvest_date, quantity, unit_type FROM {harvests}
),
per_field AS (
    SELECT field_id,
           CAST(sum({calculate_yield_bushels}(quantity, unit_type)) AS DECIMAL(22,2)) AS total_yield,
           count(*) AS harvest_count,
           max(harvest_date) AS last_harvest_date
    FROM distinct_harvests GROUP BY field_id
)
SELECT f.field_id,
       f.field_name,
       m.member_number,
       concat(m.first_name, ' ', m.last_name) AS member_name,
       f.acreage,
       c.name AS current_crop,
       p.total_yield,
       CAST(CAST(((p.total_yield * 1000000) - ((p.total_yield * 1000000) % nullif(f.acreage, 0)))
                 / nullif(f.acreage, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS yield_per_acre,
       CAST(coalesce(p.harvest_count, 0) AS BIGINT) AS harvest_count,
       p.last_harvest_date
FROM {farm_fields} f
JOIN {member_accounts} m ON m.member_id = f.member_id
LEFT JOIN {crop_types} c ON c.crop_type_id = f.current_crop_id
LEFT JOIN per_field p ON p.field_id = f.field_id
"""

# Six checks of a finished migration: sizes of the tables, and rows whose parent is unknown.
VALIDATION_SQL = """
WITH sizes AS (
    SELECT 'crop_types' AS check_name, count(*) AS result FROM crop_management.crop_types
    UNION ALL SELECT 'member_accounts', count(*) FROM members.member_accounts
    UNION ALL SELECT 'fields', count(*) FROM crop_management.fields
    UNION ALL SELECT 'harvests', count(*) FROM crop_management.harvests
), orphans AS (
    SELECT 'Orphaned fields (no member)' AS check_name, count(*) AS result
    FROM crop_management.fields AS child
    LEFT ANTI JOIN members.member_accounts AS parent ON child.member_id = parent.member_id
    UNION ALL
    SELECT 'Orphaned harvests (no field)', count(*)
    FROM crop_management.harvests AS child
    LEFT ANTI JOIN crop_management.fields AS parent ON child.field_id = parent.field_id
)
SELECT check_name, result FROM sizes UNION ALL SELECT check_name, result FROM orphans
"""

YIELD_AND_VIEW_SQL = """
SELECT h.*, crop_management.calculate_yield_bushels(h.quantity, h.unit_type) AS expected,
       coalesce(h.yield_bushels = crop_management.calculate_yield_bushels(h.quantity, h.unit_type), false) AS equal
FROM crop_management.harvests h;
SELECT * FROM crop_management.vw_field_productivity ORDER BY field_id LIMIT 10
"""

ROTATION_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION optimal_rotation_for(target_field BIGINT)
RETURNS TABLE (field_id BIGINT, crop_type_id BIGINT, name STRING, rotation_score INT,
               current_price DECIMAL(19,4), total_score DECIMAL(22,5))
RETURN SELECT field_id, crop_type_id, name, rotation_score, current_price, total_score
       FROM coop_optimal_rotation WHERE field_id = target_field
"""

PAYMENT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION member_payment_for(target_member BIGINT, target_year INT)
RETURNS TABLE (member_id BIGINT, settlement_year INT, total_yield DECIMAL(12,2), average_grade DECIMAL(5,2),
               quality_multiplier DECIMAL(5,3), crop_type_id BIGINT, price_per_bushel DECIMAL(19,4),
               total_payment DECIMAL(19,4))
RETURN
SELECT s.member_id, s.settlement_year, q.total_yield, q.average_grade,
       coalesce(q.quality_multiplier, CAST(1.000 AS DECIMAL(5,3))),
       CASE WHEN q.member_id IS NOT NULL THEN q.crop_type_id ELSE d.crop_type_id END,
       CASE WHEN q.member_id IS NOT NULL THEN q.price_per_bushel ELSE p.price_per_bushel END,
       q.total_payment
FROM (SELECT CAST(target_member AS BIGINT) AS member_id, CAST(target_year AS INT) AS settlement_year) s
LEFT JOIN coop_member_payments q ON q.member_id = s.member_id AND q.settlement_year = s.settlement_year
LEFT JOIN coop_dominant_crops d ON d.member_id = s.member_id
LEFT JOIN coop_year_end_prices p ON p.crop_type_id = d.crop_type_id AND p.settlement_year = s.settlement_year
LEFT JOIN coop_bad_grades b ON b.member_id = s.member_id AND b.settlement_year = s.settlement_year
WHERE b.grade_code IS NULL OR raise_error(concat('grade_code is not numeric: ', b.grade_code)) IS NULL
"""


def register(spark: SparkSession, data_dir: str) -> None:
    """Register tables, the yield function, the view and the lookup table functions."""
    t = Tables(spark, data_dir)
    for stored, target in TARGET_NAMES.items():
        t[stored].createOrReplaceTempView(target)
    spark.sql(yield_function_sql())
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW vw_field_productivity AS " + FIELD_PRODUCTIVITY_SQL.format(
        calculate_yield_bushels="calculate_yield_bushels", **TARGET_NAMES))
    rotation.optimal_rotation(t.farm_fields, t.crop_types, t.commodity_prices).createOrReplaceTempView(
        "coop_optimal_rotation")
    # Asked for one member at a time, so the member's harvests are found before they are summed.
    crop_years = settlement.owned_crop_year(t.harvests, t.farm_fields)
    settlement.payments_from(crop_years, t.commodity_prices).createOrReplaceTempView("coop_member_payments")
    settlement.dominant_crops(crop_years).createOrReplaceTempView("coop_dominant_crops")
    prices.year_end_prices(t.commodity_prices).createOrReplaceTempView("coop_year_end_prices")
    settlement.bad_grades(t.harvests, t.farm_fields).createOrReplaceTempView("coop_bad_grades")
    spark.sql(ROTATION_FUNCTION_SQL)
    spark.sql(PAYMENT_FUNCTION_SQL)


def _declared_columns() -> Iterator[str]:
    for stored, target in QUALIFIED_NAMES.items():
        schema, table = target.split(".")
        lengths = dict(ALL_TABLES[stored].lengths)
        for i, c in enumerate(ALL_TABLES[stored].columns, 1):
            digits = (c.dtype.precision, c.dtype.scale) if isinstance(c.dtype, DecimalType) else ("null", "null")
            yield (f"('{schema}', '{table}', {i}, '{c.name}', '{c.dtype.typeName()}', {lengths.get(c.name, 'null')}, "
                   f"{digits[0]}, {digits[1]})")


def register_schemas(spark: SparkSession, data_dir: str) -> None:
    """Make the tables, the yield function and the productivity view known under their schema-qualified names.

    They go to the session's catalog, so a lasting metastore keeps them. Views
    read the Parquet tables in place, under their declared types.
    """
    for schema in ("crop_management", "members", "information_schema"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{new_output_path(spark, schema)}'")
    for stored, target in QUALIFIED_NAMES.items():
        columns = ", ".join(f"CAST({c.name} AS {c.dtype.simpleString()}) AS {c.name}" for c in ALL_TABLES[stored].columns)
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT {columns} FROM parquet.`{table_path(data_dir, stored)}`")
    spark.sql("CREATE OR REPLACE VIEW information_schema.columns AS SELECT * FROM VALUES " + ", ".join(
        _declared_columns()) + " AS c(table_schema, table_name, ordinal_position, column_name, data_type, "
        "character_maximum_length, numeric_precision, numeric_scale)")
    function = "crop_management.calculate_yield_bushels"
    spark.sql(yield_function_sql(f"CREATE OR REPLACE FUNCTION {function}"))
    spark.sql("CREATE OR REPLACE VIEW crop_management.vw_field_productivity AS " + FIELD_PRODUCTIVITY_SQL.format(
        calculate_yield_bushels=function, **QUALIFIED_NAMES))


def run_queries(spark: SparkSession, text: str) -> list[DataFrame]:
    """The result of each query of an SQL script, such as a migration's own validation queries, in order."""
    # Semicolons inside quotes and comments end no query.
    queries = re.findall(r"(?:'[^']*'|--[^\n]*|[^;'])+", text)
    return [spark.sql(q) for q in queries if re.sub(r"--[^\n]*", "", q).strip()]


def sql_validation_job(spark: SparkSession, data_dir: str, queries_file: str | None = None) -> DataFrame:
    """Row counts and orphans of the migrated tables, asked in SQL under their schema-qualified names.

    Also writes the stored yields beside computed ones and a sample of the
    productivity view, and the results of each query in the script
    ``queries_file``, which runs as it stands.
    """
    register_schemas(spark, data_dir)
    more = YIELD_AND_VIEW_SQL
    if queries_file:
        more += ";" + spark.read.text(queries_file, wholetext=True).first()[0]
    for i, result in enumerate(run_queries(spark, more)):
        result.write.parquet(new_output_path(spark, f"sql_validation_{i + 1}"))
    return spark.sql(VALIDATION_SQL)


def sql_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL entry points and return the productivity view."""
    register(spark, data_dir)
    return spark.sql("SELECT * FROM vw_field_productivity")
