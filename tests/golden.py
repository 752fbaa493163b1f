"""A small hand-made cooperative (made up for the tests) whose results were
worked out by hand with exact decimal arithmetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from coop_analytics.schema import (
    COMMODITY_PRICES,
    CROP_TYPES,
    FARM_FIELDS,
    FERTILIZER_STOCK,
    HARVEST_CHANGES,
    HARVESTS,
    MEMBER_ACCOUNTS,
)

T0 = datetime(2024, 1, 1)

CROPS = [
    (1, "Corn", "Spring/Summer", 120, D("10.00"), D("30.00"), "High", T0, T0),
    (2, "Soybeans", "Spring/Summer", 100, D("15.00"), D("28.00"), "Medium", T0, T0),
    (3, "Wheat", "Fall/Winter", 180, D("0.00"), D("25.00"), "Low", T0, T0),
    (4, "Barley", "Spring", 90, D("5.00"), D("22.00"), "Medium", T0, T0),
    (5, "Oats", "Spring", 80, D("7.00"), D("20.00"), "Medium", T0, T0),
]

MEMBERS = [
    (1, "M001", "John", "Smith", None, None, None, None, "IA", None, date(2020, 1, 15), "Active", T0, T0),
    (2, "M002", "Mary", "Johnson", None, None, None, None, "IA", None, date(2019, 5, 20), "Active", T0, T0),
    (3, "M003", "Robert", "Williams", None, None, None, None, "IA", None, date(2021, 3, 10), "Active", T0, T0),
]

SQUARE = "POLYGON((0 0, 1 0, 1 1, 0 1, 0 0))"
FIELDS = [
    (1, 1, "North", D("100.00"), "Loam", "None", SQUARE, 1, T0, T0),
    (2, 1, "South", D("40.00"), "Clay", "None", SQUARE, 2, T0, T0),
    (3, 2, "East", D("3.00"), "Loam", "None", SQUARE, 3, T0, T0),
    (4, 3, "West", D("25.50"), "Sand", "None", None, None, T0, T0),
    (5, 3, "Creek", D("10.00"), "Loam", "None", "POINT(0 0)", 5, T0, T0),
]


def harvest(hid, field, crop, day, qty, unit, grade, stored=None):
    return (hid, field, crop, day, D(qty), unit, None if stored is None else D(stored), D("15.00"), grade, T0)


HARVEST_ROWS = [
    harvest(1, 1, 1, date(2023, 9, 15), "1000.00", "bushels", "92", "1000.00"),
    harvest(2, 1, 1, date(2024, 9, 20), "10.00", "tonnes", "89.99", "367.44"),
    harvest(3, 2, 2, date(2024, 10, 1), "500.00", "bushels", "90", "500.00"),
    harvest(4, 3, 3, date(2024, 7, 10), "5.00", "hundredweight", "80", "8.34"),
    harvest(5, 3, 3, date(2024, 7, 11), "1000.00", "kilograms", None, "36.74"),
    harvest(6, 5, 5, date(2024, 8, 1), "2.00", "Tonnes", "69.99", "73.49"),
    harvest(7, 5, 5, date(2024, 8, 2), "7.00", "crates", "69.99", "7.00"),
]

PRICES = [
    (1, 1, date(2023, 12, 29), D("4.7000"), "CBOT", T0),
    (2, 1, date(2024, 12, 31), D("4.5000"), "CBOT", T0),
    (3, 2, date(2024, 12, 31), D("10.1239"), "CBOT", T0),
    (4, 3, date(2024, 12, 30), D("5.5000"), "CBOT", T0),
    (5, 5, date(2024, 12, 31), D("3.5000"), "CBOT", T0),
    (6, 5, date(2024, 12, 31), D("3.6000"), "CBOT", T0),
]

STOCK = [
    (1, "Urea", "Acme", D("5.00"), "bags", D("12.5000"), D("10.00"), None, None, T0),
    (2, "Potash", "Acme", D("-2.00"), "bags", D("3.3333"), D("1.00"), None, None, T0),
    (3, "Lime", "Acme", D("50.00"), "bags", D("1.0000"), None, None, None, T0),
    (4, "Gypsum", "Acme", D("20.00"), "Bags", D("2.0000"), D("20.00"), None, None, T0),
]

CHANGE_TIME = datetime(2025, 1, 2, 8, 0, 0)


def change(stmt, op, row=None, hid=None):
    if row is None:
        return (stmt, op, "clerk", CHANGE_TIME, hid, None, None, None, None, None, None, None, None)
    r = list(row)
    return (stmt, op, "clerk", CHANGE_TIME, r[0], r[1], r[2], r[3], r[4], r[5], r[7], r[8], r[9])


CHANGES = [
    change(1, "INSERT", harvest(8, 2, 2, date(2024, 10, 5), "20.00", "bushels", "88")),
    change(2, "UPDATE", harvest(2, 1, 1, date(2024, 9, 20), "100.00", "tonnes", "89.99")),
    change(3, "UPDATE", HARVEST_ROWS[4]),
    change(4, "DELETE", hid=7),
]


def tables(spark) -> dict:
    return {
        "crop_types": spark.createDataFrame(CROPS, CROP_TYPES.schema),
        "member_accounts": spark.createDataFrame(MEMBERS, MEMBER_ACCOUNTS.schema),
        "farm_fields": spark.createDataFrame(FIELDS, FARM_FIELDS.schema),
        "harvests": spark.createDataFrame(HARVEST_ROWS, HARVESTS.schema),
        "commodity_prices": spark.createDataFrame(PRICES, COMMODITY_PRICES.schema),
        "fertilizer_stock": spark.createDataFrame(STOCK, FERTILIZER_STOCK.schema),
        "harvest_changes": spark.createDataFrame(CHANGES, HARVEST_CHANGES.schema),
    }
