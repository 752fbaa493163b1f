"""The text operators on small made-up rows, against plain Python where results are exact."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coop_analytics.llm import (components, language_models, latent_search, line_runs, near_duplicates, packing, quality,
                                url_rules, warc, word_languages)
from coop_analytics.llm.ngrams import word_codes

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(3, 7))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    body = prose(1, 120)
    return [None, "", " \t\n", "one", "one two", body, body, prose(2, 30_000), "é ß " * 40, "same line\n" * 30 + prose(3, 80)]


def test_quality_measures(spark, odd_texts):
    rows = quality.judge(table(spark, odd_texts)).collect()
    for r in rows:
        text = r.text or ""
        words = text.encode().split()
        at = defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i:i + 3])].append(i)
        covered = {p + k for v in at.values() if len(v) > 1 for p in v for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert not (r.base_failed and r.kept)
    assert len(rows) == len(odd_texts)
    assert {r.doc_id for r in rows if r.kept} >= {5, 6}


def test_rule_order_does_not_change_verdicts(spark):
    docs = table(spark, [prose(i, 60) + (" ###" * 60 if i % 2 else "") for i in range(8)])
    rules = quality.default_rules()
    a = {(r.doc_id, r.kept) for r in quality.judge(docs, rules).collect()}
    b = {(r.doc_id, r.kept) for r in quality.judge(docs, rules[::-1]).collect()}
    assert a == b == {(i, i % 2 == 0) for i in range(8)}


def test_common_lines_go(spark):
    texts = [f"  Share THIS \n{prose(i, 5)}\n" for i in range(12)] + [None, "", "share this", "Share this"]
    rows = {r.doc_id: r for r in line_runs.drop_common_lines(table(spark, texts)).collect()}
    assert all(rows[i].text == f"{prose(i, 5)}\n" and (rows[i].n_lines, rows[i].n_dropped) == (3, 1) for i in range(12))
    assert [(rows[i].text, rows[i].n_lines, rows[i].n_dropped) for i in (12, 13, 14, 15)] == [
        ("", 1, 0), ("", 1, 0), ("", 1, 1), ("Share this", 1, 0)]


def test_one_copy_of_a_common_text_stays(spark):
    body = f"{prose(4, 60)}\n{prose(5, 60)}\n{prose(4, 60)}"
    docs = table(spark, [prose(6, 80), *[body] * 12, f"{prose(7, 70)}\n{prose(5, 60)}"])
    left = corpus_pipeline.own_lines(spark, docs, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {(0, prose(6, 80)), (1, body), (13, prose(7, 70))}
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, left, "").collect()} == {0, 1, 13}


def test_later_batches_leave_settled_lines_out(spark, monkeypatch):
    texts = ["common\n" + prose(i, 5) for i in range(60)]
    counted, push = [], line_runs.LineRuns._push

    def watched(self, level, run):
        if not level:
            counted.append((len(self.settled), run.where(F.col("hash") == F.md5(F.lit("common"))).count()))
        push(self, level, run)

    monkeypatch.setattr(line_runs.LineRuns, "_push", watched)
    rows = line_runs.drop_common_lines(table(spark, texts)).collect()
    assert all(r.n_dropped == 1 for r in rows)
    assert [c for c in counted if c[0]] and all(n == (not settled) for settled, n in counted)


def test_line_runs_compact(spark):
    runs = line_runs.LineRuns(min_docs=3, fan_out=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([("a",), ("b",)], "hash string"))
    runs.add(spark.createDataFrame([("c",)], "hash string"))
    assert sorted(r.hash for r in runs.common().collect()) == ["a", "b"]


def test_near_duplicates_against_all_pairs(spark, odd_texts):
    base = prose(9, 200).split()
    near = [" ".join(base[:i * 7] + ["changed"] + base[i * 7 + 1:]) for i in range(12)]
    texts = odd_texts + near + [" ".join(base)] * 3
    rows = {r.doc_id: r for r in near_duplicates.group_documents(table(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    for i, a in enumerate(sets):
        links = sum(len(a & b) >= 0.8 * len(a | b) for k, b in enumerate(sets) if k != i and a and b)
        assert rows[i].n_links == links
    assert {rows[i].class_id for i in range(len(odd_texts), len(texts))} == {len(odd_texts)}
    assert rows[0].class_id == 0 and rows[1].class_id == 1


def test_pruning_keeps_likely_pairs():
    assert near_duplicates.least_matches(32, 0.8, 1e-4) < 0.8 * 32
    assert near_duplicates.least_matches(192, 0.8, 1e-4) > near_duplicates.least_matches(32, 0.8, 1e-4)


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_packing_round_trip(spark, odd_texts, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in odd_texts]
    rows = packing.pack_table(table(spark, odd_texts)).collect()
    covered, sequences = Counter(), defaultdict(list)
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    assert packing.pack_table(table(spark, odd_texts).limit(0)).count() == 0


def test_plain_words_go_to_the_model_directly(monkeypatch):
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    prepared, encode = [], ids._encode
    monkeypatch.setattr(ids, "_encode", lambda words: (prepared.extend(words), encode(words)))
    words = [*prose(3, 300).split(), "Harvest.", "GRAIN,", "it's", "né", "ne\u0301", "x1", "s" * 5000, "a-b", "ſ", "İx", "...", "öl$$$", "straße'", "ÉTÉ", "ÿ÷", "é's", "tea's", "a<|>"]
    ids.learn({w.encode() for w in words})
    for word in words:
        assert np.frombuffer(ids[word.encode()], "<u4").tolist() == ids.tokenizer.encode(word, add_special_tokens=False).ids
    assert not [w for w in prepared if w.isalpha() or w in ("öl".encode(), "straße".encode())]


def test_windows_hold_the_wanted_shares():
    totals, taken = np.array([70_000, 20_000, 10_000]), np.zeros(3)
    for k, window in enumerate(packing.fill_windows(totals, np.array([5.0, 3.0, 2.0]), 0, 1000), 1):
        for source, tokens in window:
            taken[source] += tokens
        if k <= 50:
            assert abs(taken - k * np.array([500, 300, 200])).max() <= 1
    assert (taken == totals).all()


def test_archived_pages_without_an_id(spark, tmp_path):
    pages = [(1, "u", "x"), (None, "v", "x"), (None, None, "y"), (2, "w", "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archive_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 1, "revisit", 2), (None, 1, "revisit", 2), (None, 1, "response", None), (2, 1, "response", None)], key=str)


def test_warc_round_trip_and_salvage(spark):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (2, None, "x"), (3, "http://b/\n", None), (4, "u", ""), (5, "v", "é" * 9000)],
                                  "page_id long, url string, html string")
    rows = {r.record_id: r for r in warc.read_archives(warc.write_archives(warc.to_records(pages))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("revisit", "4"), "4": ("response", None), "5": ("response", None)}
    assert rows["5"].payload.decode() == "é" * 9000 and rows["5"].payload_digest == warc.digest(rows["5"].payload)


@pytest.mark.parametrize("plain", [False, True])
def test_salvage_logs_gaps(plain):
    # Records damaged on purpose for this test.
    made = [warc.record(str(i), None, prose(i, 50).encode(), "", None) for i in range(4)]
    made = [warc.inflate(m, 0)[0] if plain else m for m in made]
    broken = made[1][:60] + b"\0\0\0\0" + made[1][64:-9]
    data = b"junk" + made[0] + broken + made[2] + made[3][:-5]
    found = list(warc.salvage(data))
    assert [h["warc-record-id"] for _, _, s, h, _ in found if s == "valid"] == ["<0>", "<2>"]
    assert sum(n for _, n, *_ in found) == len(data)
    assert [(a, n) for a, n, s, *_ in found if s != "valid"] == [
        (0, 4), (4 + len(made[0]), len(broken)), (len(data) - len(made[3]) + 5, len(made[3]) - 5)]


def test_blocks_reach_aliases_unless_allowed(spark):
    links = [("http://x.org/1", "http://shop.net/fr/1"), ("http://x.org/1", "http://y.org/2"), ("http://z.org/3", "http://q.net/es/3"),
             ("http://z.org/3", "http://ok.com/"), (None, "http://y.org/2")]
    urls = ["http://y.org/2", "https://y.org/2#part", "http://z.org/3", "http://free.org/", None, "no scheme", "HTTP://WWW.Example.com/en/9",
            "http://example.com/en/9"]
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(links, "a string, b string"))
    found = {r.url: (r.rule, r.verdict) for r in rows.collect()}
    assert found == {
        urls[0]: (None, "block"), urls[1]: (None, "allow"), urls[2]: (None, "allow"), urls[3]: (None, "allow"), None: (None, "allow"),
        urls[5]: (None, "allow"), urls[6]: ("www.example.com/en/", "allow"), urls[7]: ("example.com/en/", "block")}


def test_innocent_pages_with_equal_links_stay_allowed(spark):
    html = '<link rel="canonical" href="/home">'
    pages = spark.createDataFrame([("http://a.net/fr/x", html), ("http://innocent.org/x", html), ("http://a.net/fr.html", None), ("http://a.net/fr", None),
                                   ("http://a.net/home", None), ("http://innocent.org/home", None)], "url string, html string")
    found = {r.url: r.verdict for r in url_rules.judge_urls(pages.select("url"), url_rules.page_links(pages)).collect()}
    assert {u for u, v in found.items() if v == "block"} == {"http://a.net/fr/x", "http://a.net/home"}


def test_links_resolve_as_browsers_do(spark):
    page = "http://h.org/a/b/c?q=1#f"
    rows = [(link, urljoin(page, link)) for link in ("d", "./d", "../d?x=../y", "/d/./e", "//g.org/d", "https://g.org", "?z", "../../d", "d/", "mailto:x")]
    rows += [("d", None)]
    table = spark.createDataFrame([(a, b, page if b else "no scheme") for a, b in rows], "link string, want string, page string")
    for r in table.withColumn("got", url_rules.resolved(table.link, table.page)).collect():
        assert r.got == r.want, r.link


def test_links_stated_in_pages(spark):
    html = ['<link rel="canonical" href="http://c/">', "<META http-equiv=refresh content=\"0; url='http://r/'\">", "<p>canonical</p>", None]
    pages = spark.createDataFrame([(f"http://{i}/", h) for i, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in url_rules.page_links(pages).collect()} == {("http://0/", "http://c/"), ("http://1/", "http://r/")}


def test_reworded_benchmark_passage(spark):
    items = [prose(100 + i, 40) for i in range(20)]
    words = items[3].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 8) + " added"
    docs = table(spark, [f"{prose(i, 100)} {x} {prose(50 + i, 90)}" for i, x in enumerate([items[0], reworded.upper(), "", prose(77, 40)])] + [None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in latent_search.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 3)}
    assert latent_search.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_passages_of_any_length(spark):
    lengths = [10, 25, 60, 100, 600, 1500, 5000]
    items = [(i, prose(400 + i, n)) for i, n in enumerate(lengths)]
    docs = []
    for i, text in items:
        reworded = [w if k % 11 != 5 else "new" for k, w in enumerate(text.split()) if k % 8 != 7]
        docs += [f"{prose(500 + i, 130)} {x} {prose(600 + i, 90)}" for x in (text, " ".join(reworded), text[:len(text) // 3])]
    found = latent_search.find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()

    # Every passage against every place of every text, word by word.
    def held(doc, item):
        a, b = (np.array([hash(w) for w in t.split()]) for t in (doc, item))
        width = len(b) + len(b) // 4 + 5
        return any(latent_search.common_length(a[at:at + width], b) >= 0.7 * len(b) for at in range(0, len(a), max(1, len(b) // 8)))

    want = {(d, i) for d, doc in enumerate(docs) for i, item in items if held(doc, item)}
    assert {(r.doc_id, r.item_id) for r in found} == want == {(3 * i + k, i) for i, _ in items for k in (0, 1)}


def test_passage_in_most_documents(spark):
    leaked = prose(70, 40)
    docs = table(spark, [f"{prose(100 + i, 50)} {leaked if i % 3 else ''} {prose(200 + i, 50)}" for i in range(12)])
    benchmark = spark.createDataFrame([(0, leaked), (1, prose(71, 40))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in latent_search.find_leaks(docs, benchmark).collect()}
    assert found == {(i, 0) for i in range(12) if i % 3}


@pytest.mark.parametrize("text", ["", " ", "a", " a\x0bb a\x0c\u00e9  b ", "\x1ca \x85b\u00a0c a", "one two one"])
def test_word_codes_tell_words_apart(text):
    words = text.encode().split()
    codes = word_codes(text).tolist()
    assert [codes.index(c) for c in codes] == [words.index(w) for w in words]


def test_target_texts_score_lower(spark):
    texts = [prose(i % 15, 80) if i < 30 else prose(i % 15, 80, "stuvwxyz") for i in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i, t, i < 30 and i % 2 == 0) for i, t in enumerate(texts)], "doc_id long, text string, target boolean")
    rows = {r.doc_id: r for r in language_models.score_documents(docs).collect()}
    assert max(rows[i].score for i in range(1, 30, 2)) < min(rows[i].score for i in range(30, 60))
    assert (rows[60].n_tokens, rows[60].score, rows[61].score) == (0, None, None)


def test_losses_from_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(language_models, "BLOCK", 40_000)
    texts = [" ".join(f"w{(i * 7919 + k * k) % 40_000}" for k in range(2_000)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, target boolean")
    split = [t.split() for t in texts]
    words, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
    rows = {r.doc_id: r for r in language_models.score_documents(docs).collect()}
    assert len(rows) == len(texts)
    for i in (0, 17):
        own, own_pairs = Counter(split[i]), Counter(zip(split[i], split[i][1:]))
        single = [words[w] - own[w] for w in split[i]]
        p = [(n + 1) / (sum(words.values()) - len(split[i]) + len(words) + 1) for n in single]
        for k, pair in enumerate(zip(split[i], split[i][1:])):
            if n := single[k]:
                p[k + 1] = n / (n + 8) * min(1, (pairs[pair] - own_pairs[pair]) / n) + 8 / (n + 8) * p[k + 1]
        assert rows[i].target_loss == pytest.approx(-np.log(p).mean())
        assert rows[i].score == pytest.approx(0)


def test_scores_do_not_depend_on_blocks_and_ranges(spark, monkeypatch):
    texts = [prose(i % 25, 20 + 7 * (i % 11)) for i in range(60)] + [None, "", "one", " "]
    docs = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, target boolean")
    whole = sorted(language_models.score_documents(docs).collect())
    monkeypatch.setattr(language_models, "BLOCK", 900)
    monkeypatch.setattr(language_models, "RANGE", 500)
    assert sorted(language_models.score_documents(docs).collect()) == whole


def test_models_send_few_bytes_for_a_pair():
    hashes = np.sort(np.random.default_rng(3).integers(-2 ** 63, 2 ** 63, 1_000_000))
    steps = language_models.packed(np.diff(hashes.view(np.uint64), prepend=np.uint64(0)))
    assert (np.cumsum(language_models.unpacked(steps), dtype=np.uint64).view(np.int64) == hashes).all()
    assert len(steps) < 6 * len(hashes)


def test_thinning_keeps_the_share():
    grams = np.arange(200_000)
    for n, ratio in [(1, 0.3), (40, 0.2), (5_000, 0.1)]:
        left = language_models.thinned(grams, np.full(len(grams), n), ratio)
        assert left.mean() == pytest.approx(n * ratio, rel=0.01)
        assert left.var() == pytest.approx(n * ratio * (1 - ratio), rel=0.03)


def test_languages_of_switched_text(spark):
    kinds = {"aa": "abcdefg", "bb": "nopqrst"}
    rows = [(i, prose(i, 90, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 30)]
    field = word_languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [prose(900, 70, "abcdefg") + " " + prose(901, 20, "nopqrst"), prose(902, 500, "nopqrst"), "12 34 !", None]
    found = {r.doc_id: r for r in word_languages.identify(table(spark, asked), field).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["aa", "bb", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and 0.6 < found[0].score < 0.95


def test_the_end_of_a_text_without_spaces_counts(spark):
    kinds = {"aa": "abcdefg", "bb": "nopqrst"}
    rows = [(i, prose(i, 90, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 30)]
    field = word_languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    start = prose(900, 20, "abcdefg").replace(" ", "")
    asked = [start, start + prose(901, 90, "nopqrst").replace(" ", "")]
    assert [r.lang_pred for r in word_languages.identify(table(spark, asked), field).orderBy("doc_id").collect()] == ["aa", "bb"]
    assert b"".join(word_languages.pieces("é" * 99 + " x")) == ("é" * 99 + "x").encode()


def test_forward_backward_against_all_paths():
    random_ = np.random.default_rng(0)
    score, step = random_.random((4, 1, 3)) + 0.1, random_.random((3, 3)) + 0.1
    total = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        p = np.prod([score[t, 0, k] for t, k in enumerate(path)]) * np.prod([step[a, b] for a, b in zip(path, path[1:])])
        for t, k in enumerate(path):
            total[t, k] += p
    each, _ = word_languages.forward_backward(score, step, np.array([4]))
    assert np.allclose(each[:, 0], total / total.sum(1, keepdims=True))
