"""Removal of lines that recur across documents, with levelled runs of line hashes.

Documents arrive in batches. Each batch leaves one sorted run of (line hash,
number of documents). When a level holds ``fan_out`` runs they are merged into
one run of the next level. Hashes that reach the limit move to the runs of
common lines, and later batches anti-join those before they are counted, so
that the lines that recur most are not counted again and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import BLANKS, lines, read_table

MIN_DOCS = 10


def line_hash(line: Column) -> Column:
    """MD5 of the line without white space at its ends and with A-Z lower-cased; NULL if nothing is left.

    Read as ISO-8859-1, each byte is one character, so lower() runs over ASCII
    quickly. It also shifts the first bytes of other characters; no two texts
    become equal by that, since the number of bytes that follow stays the same.
    """
    bare = F.btrim(line, F.lit(" " + BLANKS))
    return F.when(bare != "", F.md5(F.lower(F.decode(bare.cast("binary"), "ISO-8859-1"))))


class LineRuns:
    """Counts in how many documents each line occurs, batch after batch."""

    def __init__(self, min_docs: int = MIN_DOCS, fan_out: int = 4):
        self.min_docs, self.fan_out = min_docs, fan_out
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, hashes: DataFrame) -> None:
        """Count one batch: a column ``hash`` with one row for each document and different line."""
        new = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n_docs"))
        for run in self.settled:
            new = new.join(run.hint("merge"), "hash", "left_anti")
        self._push(0, new)

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("hash"), "line-run"))
        if len(self.levels[level]) == self.fan_out:
            merged = stored(self._merge(self.levels[level]), "line-merge")
            self.levels[level] = []
            self.settled.append(merged.where(F.col("n_docs") >= self.min_docs).select("hash"))
            self._push(level + 1, merged.where(F.col("n_docs") < self.min_docs))

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("hash").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """The hashes of all lines found in at least ``min_docs`` documents so far, each once."""
        open_runs = [run for level in self.levels for run in level]
        found = [self._merge(open_runs).where(F.col("n_docs") >= self.min_docs).select("hash")] if open_runs else []
        return reduce(DataFrame.unionAll, [*self.settled, *found])


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = 8, text: str = "text",
                      leave_first: str | None = None) -> DataFrame:
    """Every row of ``docs`` with ``text`` rid of lines that at least ``min_docs`` rows have.

    Adds n_lines and n_dropped. Every row counts as a document, repeated rows
    too; a line counts once for each. Empty lines always stay. A NULL text has
    one empty line and becomes the empty text. An empty table stays empty.
    Columns of ``docs`` named n_lines or n_dropped are replaced. With
    ``leave_first``, a column of ``docs``, each line stays in the document that
    has the least value of it among those with the line.
    """
    row = F.struct(*([F.col(leave_first).alias("first")] if leave_first else []), F.md5(text).alias("text"))
    keyed = docs.where(F.col(text).isNotNull()).select(row.alias("_row"), F.transform(lines(F.col(text)), line_hash).alias("_hashes"))
    keyed = stored(keyed.withColumn("_batch", F.pmod(F.xxhash64("_row.text"), F.lit(batches))), "line-hashes", by="_batch")
    runs = LineRuns(min_docs)
    for i in range(batches):
        batch = keyed.where(F.col("_batch") == i)
        runs.add(batch.select(F.explode(F.array_distinct("_hashes")).alias("hash")).where("hash IS NOT NULL"))
    at = keyed.select("_row", F.posexplode("_hashes").alias("_at", "hash")).where("hash IS NOT NULL")
    found = at.join(stored(runs.common(), "common-lines"), "hash")
    if leave_first:
        found = stored(found, "common-places")
        found = found.join(found.groupBy("hash").agg(F.min("_row").alias("_row")), ["hash", "_row"], "left_anti")
    return _remove(docs.withColumn("_row", row), found.groupBy("_row").agg(F.collect_set("_at").alias("_gone")), text)


def _remove(docs: DataFrame, gone: DataFrame, text: str) -> DataFrame:
    """``docs`` without the lines whose positions ``gone`` lists by ``_row``."""
    out = docs.join(gone, "_row", "left").withColumn("_lines", lines(F.col(text)))
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    left = F.transform(F.array_except(every, F.col("_gone")), lambda i: F.get(F.col("_lines"), i))
    out = out.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
        text: F.when(F.col("_gone").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join(left, "\n")),
    })
    return out.withColumn("n_dropped", F.greatest("n_dropped", F.lit(0))).drop("_row", "_gone", "_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and the SHA-256 of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
