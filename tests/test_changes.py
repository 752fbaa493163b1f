"""The set-based change feed job against a row-by-row replay of the same feed."""

from __future__ import annotations

import datetime
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coop_analytics.operators.changes import apply_feed, assign_identity, key_floor, replay_audit
from coop_analytics.sources.sinks import write_table
from coop_analytics.sources.tables import Tables
from tests.sequential import replay


def _plain(img):
    if img is None:
        return None
    out = {}
    for k, v in img.items():
        if v is None:
            continue
        if isinstance(v, (int, Decimal)):
            out[k] = str(Decimal(v).normalize())
        elif isinstance(v, datetime.datetime):
            out[k] = v.isoformat(timespec="microseconds")
        elif isinstance(v, datetime.date):
            out[k] = v.isoformat()
        else:
            out[k] = v
    return out


def _parsed(text):
    if text is None:
        return None
    arr = json.loads(text, parse_float=Decimal)
    assert len(arr) == 1
    return {k: str(Decimal(v).normalize()) if isinstance(v, (int, Decimal)) else v for k, v in arr[0].items()}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_root):
    t = Tables(spark, os.path.join(data_root, request.param))
    harvests = [r.asDict() for r in t.harvests.distinct().collect()]
    feed = [r.asDict() for r in t.harvest_changes.collect()]
    fields = {r[0] for r in t.farm_fields.select("field_id").collect()}
    crops = {r[0] for r in t.crop_types.select("crop_type_id").collect()}
    return t, harvests, feed, fields, crops


@pytest.mark.parametrize("chunk_width", [1 << 16, 5])
def test_feed_matches_row_by_row_replay(case, chunk_width):
    t, harvests, feed, fields, crops = case
    state, audit, rejects = replay(harvests, feed, fields, crops)
    fed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types, chunk_width=chunk_width)
    snap = {r.harvest_id: r.asDict() for r in fed.snapshot().collect()}
    assert snap == state
    got_rejects = sorted((tuple(r) for r in fed.rejects().collect()), key=repr)
    assert got_rejects == sorted(rejects, key=repr)
    got = sorted((r.statement_id, r.harvest_id, r.change_type, json.dumps(_parsed(r.old_value), sort_keys=True),
                  json.dumps(_parsed(r.new_value), sort_keys=True))
                 for r in fed.audit(log_deletes=True).collect())
    want = sorted((s, k, op, json.dumps(_plain(o), sort_keys=True), json.dumps(_plain(n), sort_keys=True))
                  for s, k, op, o, n in audit)
    assert got == want


def test_as_of_matches_prefix_replay(case):
    t, harvests, feed, fields, crops = case
    stmts = sorted({r["statement_id"] for r in feed})
    cut = stmts[len(stmts) // 3]
    full_state, _, _ = replay(harvests, feed, fields, crops, up_to=cut)
    fed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)
    got = {r.harvest_id: r.asDict() for r in fed.snapshot(up_to_statement=cut).collect()}
    assert got == full_state
    below = {r.harvest_id for r in fed.snapshot(up_to_statement=stmts[0] - 1).collect()}
    assert below == {h["harvest_id"] for h in harvests}


def test_replay_of_audit_log_rebuilds_snapshot(case):
    t, *_ = case
    fed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)
    rebuilt = replay_audit(t.harvests, fed.audit(log_deletes=True))
    assert rebuilt.schema == fed.snapshot().schema
    assert sorted(rebuilt.collect()) == sorted(fed.snapshot().collect())


def test_keyless_ids_are_consecutive(case):
    t, *_ = case
    floor = key_floor(t.harvests, t.harvest_changes)
    ids = sorted(r.harvest_id for r in assign_identity(t.harvest_changes, floor).collect())
    assert ids == list(range(floor + 1, floor + 1 + len(ids)))


def test_the_last_row_of_a_statement_counts(spark, odd):
    t = Tables(spark, odd)
    fed = apply_feed(t.harvests, t.harvest_changes, t.farm_fields, t.crop_types)
    twice = t.harvest_changes.distinct().where("harvest_id IS NOT NULL").groupBy("statement_id", "harvest_id").count().where("count > 1")
    assert twice.count() == 1
    log = fed.audit(log_deletes=True)
    assert log.count() == log.select("statement_id", "harvest_id").distinct().count()
    entry = log.join(twice, ["statement_id", "harvest_id"]).first()
    assert _parsed(entry.new_value)["moisture_content"] == "17.75"


def test_applying_a_feed_again_changes_nothing(spark, data_root, tmp_path):
    from coop_analytics.plans.change_log import apply_new_statements

    t, root = Tables(spark, os.path.join(data_root, "sf0.001")), str(tmp_path / "feeds")
    feed = t.harvest_changes.where("harvest_id IS NOT NULL")
    half = feed.agg(F.expr("percentile(statement_id, 0.5)")).first()[0]
    rest = (feed, t.farm_fields, t.crop_types, root)
    first = write_table(apply_new_statements(t.harvests, feed.where(F.col("statement_id") <= half), *rest[1:]), str(tmp_path / "1"))
    second = write_table(apply_new_statements(first, *rest), str(tmp_path / "2"))
    assert sorted(apply_new_statements(second, *rest).collect()) == sorted(second.collect())
    fed = apply_feed(t.harvests, feed, t.farm_fields, t.crop_types)
    assert sorted(second.collect()) == sorted(fed.snapshot().collect())
    log = spark.read.parquet(os.path.join(root, "audit_log")).drop("batch_id")
    assert sorted(log.collect()) == sorted(fed.audit().collect())
