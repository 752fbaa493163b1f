"""Rule-based quality filtering as a short-circuit cascade.

Every document is measured once with built-in column functions. Further rules
run one after another and stop at the first that rejects. Their order comes
from a sample: the share of documents a rule rejects, divided by the time it
takes. The order changes only the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import BLANKS, lines, read_table, without, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to drop; NULL counts as false."""

    name: str
    rejects: Column


def default_rules(text: str = "text") -> list[Rule]:
    """Rules on the measures of :func:`measure` and on the text itself."""
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * F.size(lines(F.col(text)))),
        Rule("shouting", F.regexp_count(body, F.lit(r"[A-Z]{3}")) > 0.3 * n),
        Rule("digits", F.regexp_count(body, F.lit(r"[0-9]{4}")) > 0.3 * n),
    ]


def _repeat_words() -> Column:
    """Words covered by 3-word windows found twice or more, from windows sorted by hash.

    ``_sorted`` holds (hash, position) of every window; equal windows are neighbours.
    """
    s = F.col("_sorted")
    same = F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False)))
    at = F.transform(same, lambda x: x.at)
    covered = F.flatten(F.transform(at, lambda p: F.array(p, p + 1, p + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    word_chars counts the characters inside words, n_symbols those of
    ``SYMBOLS``, n_dup_lines the lines with a word that equal an earlier line of
    the text, n_repeat_words the words inside 3-word windows that occur twice or
    more in the text. NULL and empty texts measure 0 throughout. Only texts with
    a repeated window have their windows sorted.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blank = F.octet_length(body) - F.octet_length(without(body, " " + BLANKS))
    filled = F.filter(lines(F.col(text)), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "_words": F.transform(words(F.col(text)), lambda w: F.xxhash64(w)),
        "_filled": filled,
        "word_chars": (F.char_length(body) - blank).cast("long"),
        "n_symbols": (F.octet_length(body) - F.octet_length(without(body, SYMBOLS))).cast("long"),
    })
    w, n = F.col("_words"), F.size("_words")
    window = F.transform(F.slice(w, 1, n - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    out = out.withColumns({
        "n_words": n.cast("long"),
        "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
        "_windows": F.when(n >= 3, window).otherwise(F.array().cast("array<bigint>")),
    })
    h = F.col("_windows")
    repeats = F.size(F.array_distinct(h)) < F.size(h)
    pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    out = out.withColumn("_sorted", F.when(repeats, pairs))
    out = out.withColumn("n_repeat_words", F.when(F.col("_sorted").isNotNull(), _repeat_words()).otherwise(F.lit(0)).cast("long"))
    return out.drop("_words", "_filled", "_windows", "_sorted")


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str, sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """``rules`` by share of rejected documents per second, highest first.

    Costs and shares come from about ``sample_rows`` random rows of ``docs``.
    An empty table leaves the order as it is.
    """
    total = docs.count()
    if not total or len(rules) < 2:
        return list(rules)
    part = docs if total <= sample_rows else docs.sample(sample_rows / total, seed)
    part = stored(measure(part, text), "quality-sample")
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = part.select(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("double"))).first()[0] or 0.0
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule in order that rejects the row, else NULL; later rules are not evaluated."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule.rejects, F.lit(rule.name)).otherwise(first)
    return first


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None, text: str = "text") -> DataFrame:
    """Add the measures, base_failed, rejected_by and kept to every row of ``docs``.

    Rows are neither dropped nor merged: repeated rows get equal verdicts, NULL
    and empty texts fail the base rules, an empty table stays empty. Columns of
    ``docs`` that bear the names of added ones are replaced.
    """
    rules = default_rules(text) if rules is None else rules
    ordered = order_rules(docs.select(text), rules, text)
    return measure(docs, text).withColumn("base_failed", base_failed()).withColumn(
        "rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade(ordered))
    ).withColumn("kept", F.col("rejected_by").isNull())


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    The verdicts are written before they filter, so that the optimizer does not
    copy the measures into the filter and compute them over and over.
    """
    judged = stored(judge(docs), "quality")
    return judged.where("kept").select(*docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "rejected_by")
