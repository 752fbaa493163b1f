"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return the
columns of ``documents``; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm import latent_search, line_runs, near_duplicates, packing, quality
from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that recur across documents in the first one only, and drop documents of which nothing is left.

    One copy of a text with many copies stays whole that way.
    """
    cleaned = line_runs.drop_common_lines(docs, leave_first="doc_id").where(r"n_dropped = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return latent_search.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return packing.pack_table(docs)


STAGES = [("quality rules", good_documents), ("line dedup", own_lines), ("near duplicates", one_of_each),
          ("benchmark decontamination", unleaked), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
