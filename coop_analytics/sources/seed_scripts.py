"""Reading rows from SQL seed scripts: files of INSERT statements with literal values."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.schema import TableSpec

#: A comment, a quoted text, a mark, or any other run of characters.
TOKEN = re.compile(r"--[^\n]*|N?'(?P<text>(?:[^']+|'')*)'|(?P<mark>[(),;])|(?P<word>[^\s(),;']+)")
ROWS = "target string, row map<string,string>"


def snake_case(name: str) -> str:
    """``DaysToMaturity`` as ``days_to_maturity``; brackets and quotes around the name go."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name.strip('[]"`')).lower()


def inserted_rows(script: str) -> Iterator[tuple[str, dict[str, str | None]]]:
    """(table, values by column) of every value list. A bare NULL is None; all other values are text."""
    table, columns, values, into = "", [], None, False
    for token in TOKEN.finditer(script):
        text, mark, word = token.group("text", "mark", "word")
        if text is not None:
            values.append(text.replace("''", "'"))
        elif mark == "(":
            values = []
        elif mark == ")":
            if into:
                columns, into = [snake_case(c) for c in values], False
            elif len(values) != len(columns):
                raise ValueError(f"{len(values)} values for {len(columns)} columns of {table}")
            else:
                yield table, dict(zip(columns, values))
            values = None
        elif word and values is not None:
            values.append(word if into or word.upper() != "NULL" else None)
        elif word and word.upper() == "INTO":
            table, into = "", True
        elif word and into:
            table += word


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.string(), pa.map_(pa.string(), pa.string())
    for batch in batches:
        for script in batch.column(0):
            rows = [(table, list(row.items())) for table, row in inserted_rows(script.as_py())]
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i:i + 10_000]), kinds)], names=["target", "row"])


def read_seed_scripts(spark: SparkSession, path: str, table: str, spec: TableSpec, now: datetime | None = None) -> DataFrame:
    """The rows that the scripts at ``path`` insert into ``table``, under the columns and types of ``spec``.

    Values go to columns by the statement's own list, in any order. Columns that a statement omits
    get their defaults: status 'Active', created_date and modified_date ``now`` (the session's local
    time when not given), others NULL. Each file is read whole by one task.
    """
    rows = spark.read.text(path, wholetext=True).mapInArrow(_parsed, ROWS).where(F.lower("target") == table.lower())
    time = F.localtimestamp() if now is None else F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    defaults = {"status": F.lit("Active"), "created_date": time, "modified_date": time}

    def value(name: str, dtype) -> Column:
        return F.when(F.map_contains_key("row", name), F.col("row")[name].cast(dtype)).otherwise(
            defaults.get(name, F.lit(None)).cast(dtype)).alias(name)

    return rows.select(*[value(c.name, c.dtype) for c in spec.columns])
