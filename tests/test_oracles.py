"""Each query with a SQL statement of its result equals DuckDB running that SQL."""

from __future__ import annotations

import pytest

from coop_analytics.operators.sql import available, query_sql
from coop_analytics.plans import batch
from tests.conftest import assert_same_rows, duck, duck_rows, rows_of


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    import os

    d = os.path.join(data_root, folder)
    got = getattr(batch, f"{name}_job")(spark, d)
    con = duck(d)
    want_cols = [c[0] for c in con.execute(query_sql(name) + " LIMIT 0").description]
    assert got.columns == want_cols
    assert_same_rows(rows_of(got), duck_rows(con, query_sql(name)))
