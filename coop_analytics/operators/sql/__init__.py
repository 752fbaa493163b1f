"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each file is named for the query it states and reads the tables as views
under their stored names.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
