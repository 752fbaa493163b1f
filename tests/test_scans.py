"""Ordered per-key scans and consecutive numbering, on a table with one hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from coop_analytics.operators.scans import last_before, number_in_order


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        key = 1 if rng.random() < 0.7 else rng.randint(2, 6)
        value = rng.choice([None, None, rng.randint(0, 99)])
        rows.append((key, i * 3 + rng.randint(0, 2), i, value))
    return rows


def test_last_before_with_a_hot_key_matches_a_plain_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k bigint, ord bigint, tb bigint, v int")
    want = {}
    last = {}
    for k, o, tb, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[tb] = last.get(k)
        if v is not None:
            last[k] = v
    for width in (1, 7, 1 << 16):
        got = last_before(df, "k", "ord", "tb", F.col("v"), "prev", chunk_width=width)
        assert {r.tb: r.prev for r in got.collect()} == want, width


def test_number_in_order_is_dense_and_follows_the_order(spark):
    rows = [(r[1], r[2]) for r in _rows()]
    df = spark.createDataFrame(rows, "ord bigint, tb bigint").repartition(9)
    got = number_in_order(df, [F.col("ord").asc(), F.col("tb").asc()], 101, "n").collect()
    by_order = sorted(got, key=lambda r: (r.ord, r.tb))
    assert [r.n for r in by_order] == list(range(101, 101 + len(rows)))
