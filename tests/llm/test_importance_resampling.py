"""Importance resampling against plain Python: checksums from zlib, gains and draws from sorted lists."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from coop_analytics.llm import importance_resampling as resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text: str | None, longest: int) -> list[int]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_overlapping_and_long_spans():
    random_ = np.random.default_rng(0)
    data = random_.integers(0, 256, 50_000).astype(np.uint8)
    start = random_.integers(0, 1000, 60)
    length = np.concatenate([[1, 63, 64, 65, 128, 129], random_.integers(1, 300, 44), random_.integers(5_000, 49_000, 10)])
    want = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(start, length)]
    assert resampling.span_checksums(data, start, length).tolist() == want


@pytest.mark.parametrize("longest", [1, 3])
def test_features_of_odd_texts(longest, monkeypatch):
    monkeypatch.setattr(resampling, "TEXT_CHUNK", 40)
    texts = [None, "", " \t", "Hello  World,x", "é ß HÉLLO", "a" * 1000 + " b", "tail", "next one\ntwo three", "tail", None]
    want = sorted((i, c % 97) for i, t in enumerate(texts) for c in grams(t, longest))
    for column in (pa.array(texts), pa.array(["cut off"] + texts).slice(1), pa.array(texts, pa.large_string())):
        found = [(int(t), int(b)) for text, bucket in resampling.features(column, longest, 97) for t, b in zip(text, bucket)]
        assert sorted(found) == want


def drawn(docs: list[tuple], target: list[str | None], percent: int, least: int, longest: int) -> dict:
    def counts(texts):
        found = np.zeros(resampling.BUCKETS, int)
        np.add.at(found, [c % len(found) for t in texts for c in grams(t, longest)], 1)
        return found

    s, t = counts([x for _, x in docs]), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + len(s)) / ((a + 1) * (t.sum() + len(s))))) for a, b in zip(s, t)]
    out = {}
    for i, text in docs:
        found = [gain[c % len(s)] for c in grams(text, longest)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(grams(text, 1)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in out if out[i][0] >= least), key=lambda i: (-out[i][3], i is not None, i or 0))
    for k, i in enumerate(able[:percent * len(able) // 100]):
        out[i][4] = k + 1
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_python(spark, longest):
    docs = [(i, " ".join(f"w{(i * k) % 23} Größe" for k in range(i % 40))) for i in range(300)] + [(300, None), (301, ""), (None, "a b " * 30)]
    target = ["w1 w2 w3 größe", None, "w5 " * 20]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int")
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, longest)
    want = drawn(docs, target, 30, 20, longest)
    assert {r[0]: list(r[1:]) for r in found.collect()} == want
    assert sum(r[4] is not None for r in want.values()) == 30 * sum(r[0] >= 20 for r in want.values()) // 100


def test_repeated_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    text = " ".join(f"w{k}" for k in range(25))
    twice = spark.createDataFrame([(1, text)] * 4, none.schema)
    found = resampling.resample(twice, none, percent=50).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 1, 2] and len({r.score for r in found}) == 1
    assert resampling.resample(none, none).count() == 0
