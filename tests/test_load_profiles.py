"""Load profiles against exact figures, and their merging without the rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from coop_analytics.operators.load_profiles import PROFILE_COLUMNS, merged, profile_loads, readable
from coop_analytics.plans import batch
from coop_analytics.schema import HARVESTS
from coop_analytics.sources.tables import Tables

MEASURED = ["quantity", "yield_bushels", "moisture_content"]


def text(value):
    return None if value is None else str(value) + (".000000" if hasattr(value, "hour") and not value.microsecond else "")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profiles_are_near_exact_figures(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = Tables(spark, folder).harvests.collect()
    loads = {"all": rows}
    for r in rows:
        loads.setdefault(str(r.created_date.year) if r.created_date else "undated", []).append(r)
    found = batch.harvest_load_profiles_job(spark, folder)
    assert found.columns == PROFILE_COLUMNS
    found = {(r.load, r.column_name): r for r in found.collect()}
    assert set(found) == {(load, c) for load in loads for c in HARVESTS.column_names}
    for (load, column), r in found.items():
        values = [x[column] for x in loads[load] if x[column] is not None]
        key = str.encode if values and isinstance(values[0], str) else None
        assert (r.row_count, r.null_count) == (len(loads[load]), len(loads[load]) - len(values))
        assert (r.min_value, r.max_value) == ((text(min(values, key=key)), text(max(values, key=key))) if values else (None, None))
        assert abs(r.distinct_count - len(set(values))) <= 0.05 * len(set(values))
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            if column not in MEASURED or not values:
                assert r[name] is None
                continue
            assert sum(v < r[name] for v in values) <= (q + 0.01) * len(values)
            assert sum(v > r[name] for v in values) <= (1.01 - q) * len(values)


def test_two_loads_merge_to_the_profile_of_both(spark, data_root):
    table = Tables(spark, f"{data_root}/sf0.001").harvests
    one, two = (profile_loads(table.where(f"harvest_id % 2 = {i}"), table.harvest_id % 2) for i in (0, 1))
    got = {r.column_name: r for r in readable(merged(one.unionByName(two))).collect()}
    want = {r.column_name: r for r in readable(merged(profile_loads(table, table.harvest_id * 0))).collect()}
    for column, r in got.items():
        assert r[:6] == want[column][:6] and r.distinct_count == pytest.approx(want[column].distinct_count, rel=0.03)
    assert got["quantity"].p50 == pytest.approx(want["quantity"].p50, rel=Decimal("0.1"))
