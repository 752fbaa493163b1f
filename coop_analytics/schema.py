"""Declared schemas and constraints of the cooperative's tables.

Every table is read under its declared schema, never an inferred one, and the
constraint checks, loads and migrations all take their rules from the
``TableSpec`` objects below, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    ref_table: str
    ref_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in target order, with its keys and rules."""

    name: str
    columns: tuple[Column, ...]
    key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


C = Column

CROP_TYPES = TableSpec(
    "crop_types",
    (
        C("crop_type_id", BIGINT, True),
        C("name", STRING, True, 100),
        C("growing_season", STRING, True, 50),
        C("days_to_maturity", INT, True),
        C("min_temperature", dec(5, 2)),
        C("max_temperature", dec(5, 2)),
        C("water_requirement", STRING, False, 20),
        C("created_date", TIMESTAMP),
        C("modified_date", TIMESTAMP),
    ),
    key="crop_type_id",
    unique=("crop_type_id",),
)

MEMBER_ACCOUNTS = TableSpec(
    "member_accounts",
    (
        C("member_id", BIGINT, True),
        C("member_number", STRING, True, 20),
        C("first_name", STRING, True, 50),
        C("last_name", STRING, True, 50),
        C("email", STRING, False, 100),
        C("phone_number", STRING, False, 20),
        C("address", STRING, False, 200),
        C("city", STRING, False, 50),
        C("state", STRING, False, 2),
        C("zip_code", STRING, False, 10),
        C("membership_date", DATE, True),
        C("status", STRING, False, 20),
        C("created_date", TIMESTAMP),
        C("modified_date", TIMESTAMP),
    ),
    key="member_id",
    unique=("member_id", "member_number"),
)

FARM_FIELDS = TableSpec(
    "farm_fields",
    (
        C("field_id", BIGINT, True),
        C("member_id", BIGINT, True),
        C("field_name", STRING, True, 100),
        C("acreage", dec(10, 2), True),
        C("soil_type", STRING, False, 50),
        C("irrigation_type", STRING, False, 50),
        C("gps_boundary", STRING),
        C("current_crop_id", BIGINT),
        C("created_date", TIMESTAMP),
        C("modified_date", TIMESTAMP),
    ),
    key="field_id",
    unique=("field_id",),
    foreign_keys=(
        ForeignKey("FK_Fields_Member", "member_id", "member_accounts", "member_id"),
        ForeignKey("FK_Fields_CurrentCrop", "current_crop_id", "crop_types", "crop_type_id"),
    ),
)

HARVESTS = TableSpec(
    "harvests",
    (
        C("harvest_id", BIGINT, True),
        C("field_id", BIGINT, True),
        C("crop_type_id", BIGINT, True),
        C("harvest_date", DATE, True),
        C("quantity", dec(12, 2), True),
        C("unit_type", STRING, True, 20),
        C("yield_bushels", dec(12, 2)),
        C("moisture_content", dec(5, 2)),
        C("grade_code", STRING, False, 10),
        C("created_date", TIMESTAMP),
    ),
    key="harvest_id",
    unique=("harvest_id",),
    foreign_keys=(
        ForeignKey("FK_Harvests_Field", "field_id", "farm_fields", "field_id"),
        ForeignKey("FK_Harvests_CropType", "crop_type_id", "crop_types", "crop_type_id"),
    ),
)

COMMODITY_PRICES = TableSpec(
    "commodity_prices",
    (
        C("price_id", BIGINT, True),
        C("crop_type_id", BIGINT, True),
        C("market_date", DATE, True),
        C("price_per_bushel", dec(19, 4), True),
        C("market_name", STRING, False, 100),
        C("created_date", TIMESTAMP),
    ),
    key="price_id",
    unique=("price_id",),
    foreign_keys=(
        ForeignKey("FK_Prices_CropType", "crop_type_id", "crop_types", "crop_type_id"),
    ),
)

FERTILIZER_STOCK = TableSpec(
    "fertilizer_stock",
    (
        C("stock_id", BIGINT, True),
        C("product_name", STRING, True, 100),
        C("manufacturer_name", STRING, False, 100),
        C("quantity_on_hand", dec(12, 2), True),
        C("unit", STRING, True, 20),
        C("cost_per_unit", dec(19, 4), True),
        C("reorder_level", dec(12, 2)),
        C("last_restock_date", DATE),
        C("expiration_date", DATE),
        C("created_date", TIMESTAMP),
    ),
    key="stock_id",
    unique=("stock_id",),
)

HARVEST_CHANGES = TableSpec(
    "harvest_changes",
    (
        C("statement_id", BIGINT, True),
        C("op", STRING, True),
        C("changed_by", STRING),
        C("changed_at", TIMESTAMP),
        C("harvest_id", BIGINT),
        C("field_id", BIGINT),
        C("crop_type_id", BIGINT),
        C("harvest_date", DATE),
        C("quantity", dec(12, 2)),
        C("unit_type", STRING),
        C("moisture_content", dec(5, 2)),
        C("grade_code", STRING),
        C("created_date", TIMESTAMP),
    ),
    key="statement_id",
)

LEGACY_HARVESTS = TableSpec(
    "legacy_harvests",
    (
        C("HarvestId", BIGINT, True),
        C("FieldId", BIGINT, True),
        C("CropTypeId", INT, True),
        C("HarvestDate", DATE, True),
        C("YieldBushels", dec(12, 2)),
        C("Quantity", dec(12, 2), True),
        C("UnitType", STRING, True, 20),
        C("MoistureContent", dec(5, 2)),
        C("GradeCode", STRING, False, 10),
        C("CreatedDate", TIMESTAMP),
    ),
    key="HarvestId",
    unique=("HarvestId",),
)


def legacy_name(column: str) -> str:
    """Name of a column in the legacy database: PascalCase, with GPS in capitals."""
    return "".join("GPS" if part == "gps" else part.capitalize() for part in column.split("_"))


def _legacy(spec: TableSpec) -> TableSpec:
    """The legacy export of a table with the same columns in the same order."""
    return TableSpec(f"legacy_{spec.name}", tuple(replace(c, name=legacy_name(c.name)) for c in spec.columns),
                     key=legacy_name(spec.key), unique=tuple(map(legacy_name, spec.unique)))


LEGACY_CROP_TYPES = _legacy(CROP_TYPES)
LEGACY_MEMBER_ACCOUNTS = _legacy(MEMBER_ACCOUNTS)
LEGACY_FARM_FIELDS = _legacy(FARM_FIELDS)
LEGACY_COMMODITY_PRICES = _legacy(COMMODITY_PRICES)

# New members to insert; the table gives them their keys.
MEMBER_SEED = TableSpec(
    "member_seed",
    tuple(MEMBER_ACCOUNTS.column(c) for c in ("member_number", "first_name", "last_name", "email", "phone_number",
                                              "membership_date", "status")),
    key="member_number",
)

HARVEST_AUDIT_LOG = TableSpec(
    "harvest_audit_log",
    (
        C("statement_id", BIGINT),
        C("harvest_id", BIGINT, True),
        C("change_type", STRING, True),
        C("changed_by", STRING),
        C("change_date", TIMESTAMP),
        C("old_value", STRING),
        C("new_value", STRING),
    ),
    key="harvest_id",
)

UNIT_FACTORS = TableSpec(
    "unit_factors",
    (
        C("crop_type_id", BIGINT, True),
        C("unit", STRING, True),
        C("bushels_per_unit", dec(14, 7), True),
    ),
    key="crop_type_id",
)

GRADE_BANDS = TableSpec(
    "grade_bands",
    (
        C("band_id", BIGINT, True),
        C("crop_type_id", BIGINT),
        C("min_grade", dec(5, 2), True),
        C("max_grade", dec(5, 2), True),
        C("multiplier", dec(5, 3), True),
    ),
    key="band_id",
)

ROTATION_RULES = TableSpec(
    "rotation_rules",
    (
        C("rule_id", BIGINT, True),
        C("previous_crop_id", BIGINT, True),
        C("soil_type", STRING),
        C("candidate_crop_id", BIGINT, True),
        C("rotation_score", INT, True),
    ),
    key="rule_id",
)

# The six domain tables the constraint checks and row counts cover, in report order.
DOMAIN_TABLES = (
    CROP_TYPES,
    MEMBER_ACCOUNTS,
    FARM_FIELDS,
    HARVESTS,
    COMMODITY_PRICES,
    FERTILIZER_STOCK,
)

ALL_TABLES = {
    spec.name: spec
    for spec in (
        *DOMAIN_TABLES,
        HARVEST_CHANGES,
        LEGACY_HARVESTS,
        LEGACY_CROP_TYPES,
        LEGACY_MEMBER_ACCOUNTS,
        LEGACY_FARM_FIELDS,
        LEGACY_COMMODITY_PRICES,
        MEMBER_SEED,
        HARVEST_AUDIT_LOG,
        UNIT_FACTORS,
        GRADE_BANDS,
        ROTATION_RULES,
    )
}

# The harvest row image carried by the change feed, the audit log and snapshots.
HARVEST_COLUMNS = HARVESTS.column_names
