"""Native column expressions on whole texts, shared by the text operators.

A word is a run of characters other than ASCII white space (space and the
characters 9 to 13); a line is what lies between line feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = "\t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one Parquet table per name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def without(text: Column, characters: str) -> Column:
    """``text`` with every occurrence of each of ``characters`` removed."""
    for c in characters:
        text = F.replace(text, F.lit(c))
    return text


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    text = F.coalesce(text, F.lit(""))
    for c in BLANKS:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lines(text: Column) -> Column:
    """The lines of ``text``; NULL and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
