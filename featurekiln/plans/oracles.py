"""Reference SQL of the catalog's queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file states, over views named after the tables and
with the catalog's run parameters written in, what the query returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one catalog query."""
    return resources.files("featurekiln.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("featurekiln.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
