"""Rows from INSERT statements. The scripts and people are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from coop_analytics.schema import CROP_TYPES, MEMBER_ACCOUNTS
from coop_analytics.sources.seed_scripts import inserted_rows, read_seed_scripts, snake_case

NOW = datetime(2025, 3, 1, 12)
MEMBERS = """-- Two members; 'quoted' in a comment
INSERT INTO Members.MemberAccounts (MemberNumber, LastName, FirstName, MembershipDate, Status)
VALUES ('M1', 'O''Neil -- no comment; (really)', ' Zoë
Ann ', '2020-01-15', NULL), -- a comment, with (marks)
    ('M2', 'NULL', '', '2019-05-20', 'Active');
insert into members.memberaccounts (LastName, MemberNumber) values (N'Grün', 'M3')"""
CROPS = """INSERT INTO [CropManagement].[CropTypes] ([Name], GrowingSeason, DaysToMaturity, MinTemperature, MaxTemperature)
VALUES ('Corn', 'Summer', 120, -10.5, 30.0), ('Rye', 'Winter', 200, NULL, .5);"""


def test_text_returns_exactly(spark, tmp_path):
    (tmp_path / "members.sql").write_text(MEMBERS)
    (tmp_path / "crops.sql").write_text(CROPS)
    members = {r.member_number: r for r in read_seed_scripts(spark, str(tmp_path), "Members.MemberAccounts", MEMBER_ACCOUNTS, NOW).collect()}
    one, two, three = (members[f"M{i}"] for i in (1, 2, 3))
    assert (one.last_name, one.first_name, one.membership_date, one.status) == (
        "O'Neil -- no comment; (really)", " Zoë\nAnn ", date(2020, 1, 15), None)
    assert (two.last_name, two.first_name, two.status, two.created_date) == ("NULL", "", "Active", NOW)
    assert (three.last_name, three.first_name, three.status, three.modified_date) == ("Grün", None, "Active", NOW)
    crops = read_seed_scripts(spark, str(tmp_path), "[CropManagement].[CropTypes]", CROP_TYPES, NOW).orderBy("name").collect()
    assert [(c.name, c.days_to_maturity, c.min_temperature, c.max_temperature) for c in crops] == [
        ("Corn", 120, Decimal("-10.50"), Decimal("30.00")), ("Rye", 200, None, Decimal("0.50"))]


def test_names_and_wrong_lists():
    assert [snake_case(c) for c in ("DaysToMaturity", "[GPSBoundary]", "Id", "zip_code")] == ["days_to_maturity", "gps_boundary", "id", "zip_code"]
    with pytest.raises(ValueError, match="2 values for 1 columns"):
        list(inserted_rows("INSERT INTO t (a) VALUES (1, 2)"))
