"""Empty tables stay empty, and repeated rows each get the result of their copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coop_analytics.llm import language_models, line_runs, quality, url_rules, word_languages
from tests.llm.test_text_operators import DOCS, prose

SCORED = "doc_id long, text string, target boolean"


def identified(docs):
    field = word_languages.train(docs.select("text", "lang"))
    return word_languages.identify(docs, field)


def test_no_addresses(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), spark.createDataFrame([], "a string, b string")).count() == 0


def test_copies_score_alike(spark):
    rows = [(i, prose(i, 60), i % 2 == 0) for i in range(12)]
    found = language_models.score_documents(spark.createDataFrame(rows + rows[:3] * 2, SCORED)).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r.doc_id, []).append(r.score)
    assert sorted(map(len, by_id.values())) == [1] * 9 + [3] * 3 and all(len(set(s)) == 1 for s in by_id.values())


def test_copies_get_equal_verdicts_and_lines(spark):
    text = f"{prose(1, 60)}\nshared line"
    docs = spark.createDataFrame([(1, text, "en", "a", 0)] * 12 + [(2, "shared line", "en", "a", 0)], DOCS)
    kept = quality.judge(docs).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("kept").alias("verdicts")).collect()
    assert {(r.doc_id, r.n, r.verdicts) for r in kept} == {(1, 12, 1), (2, 1, 1)}
    lines = line_runs.drop_common_lines(docs).collect()
    assert len(lines) == 13 and {(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in lines} == {(1, 2, 2, ""), (2, 1, 1, "")}
