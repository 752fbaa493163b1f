"""Exact inner product search against all products."""

from __future__ import annotations

import numpy as np
import pytest

from coop_analytics.llm import inner_products

ROWS = "vec_id long, vector array<long>"


def best(vectors: dict[int, np.ndarray], queries: dict[int, np.ndarray], top: int) -> set[tuple]:
    out = set()
    for q, x in queries.items():
        scores = sorted((-int(sum(a * b for a, b in zip(x, y))), i) for i, y in vectors.items() if i != q)
        out |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:top])}
    return out


@pytest.mark.parametrize("group", [7, 50, 1000])
def test_results_equal_all_products(spark, group):
    r = np.random.default_rng(group)
    center = r.normal(0, 60, (4, 20))
    vectors = {i: (center[i % 4] * r.lognormal(0, 0.8) + r.normal(0, 20, 20)).astype(int) for i in range(220)}
    vectors |= {300 + i: vectors[5] for i in range(40)} | {400: np.zeros(20, int), 401: vectors[7][:9]}
    queries = {i: v for i, v in vectors.items() if i % 10 == 0} | {-4: r.integers(-90, 90, 20)}
    table, asked = (spark.createDataFrame([(i, v.tolist(), 1) for i, v in x.items()], ROWS + ", score int") for x in (vectors, queries))
    assert {tuple(x) for x in inner_products.top_inner_products(table, asked, 5, group).collect()} == best(vectors, queries, 5)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, -4]), (3, None), (4, [1, None]), (None, [1, 1]), (5, [])], ROWS)
    found = inner_products.top_inner_products(table, table).collect()
    assert {tuple(r) for r in found} == best({1: [1, 2], 2: [3, -4], 5: []}, {1: [1, 2], 2: [3, -4], 5: []}, 5)
    assert inner_products.top_inner_products(table.where("vec_id = 1"), table.where("vec_id = 1")).count() == 0
    assert inner_products.top_inner_products(table.limit(0), table).count() == 0


def test_components_are_rounded_down(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [None, 1.0])]
    found = inner_products.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [r.vector for r in found] == [[128, -1], None, None, None, None]


def test_tight_floors_drop_most_pairs():
    r = np.random.default_rng(3)
    vectors = r.normal(0, 1, (500, 40)) * 0.5 ** np.arange(40) * 1000
    axes = inner_products.rotation(vectors)
    length = np.linalg.norm((vectors @ axes)[:, :5], axis=1) / np.linalg.norm(vectors, axis=1)
    assert np.allclose(axes @ axes.T, np.eye(40)) and length.min() > 0.9
