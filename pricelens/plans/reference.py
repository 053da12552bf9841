"""Reference SQL that states, in DuckDB's dialect, what named queries return.

The files in ``sql/`` are written over views named ``transaction_lines``,
``products`` and ``competitor_quotes`` and serve as independent checks of the
Spark plans; they are not used to compute results.
"""

from __future__ import annotations

import re
from importlib import resources


def _folder():
    return resources.files("pricelens.plans").joinpath("sql")


def with_mart(sql: str) -> str:
    """``sql`` with the shared definitions of ``mart`` and ``mart_counts`` put in front, if it reads them."""
    if not re.search(r"\b(FROM|JOIN) mart(_counts)?\b", sql):
        return sql
    shared = resources.files("pricelens.plans").joinpath("mart_reference.sql").read_text()
    comments, body = re.fullmatch(r"((?:--[^\n]*\n)*)(.*)", sql, flags=re.DOTALL).groups()
    start, rest = re.fullmatch(r"(WITH (?:RECURSIVE )?)?(.*)", body, flags=re.DOTALL).groups()
    return f"{comments}{start or 'WITH '}{shared}{',' if start else ''}\n{rest}"


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return with_mart(_folder().joinpath(f"{name}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL text by query name."""
    return {
        entry.name[: -len(".sql")]: with_mart(entry.read_text())
        for entry in sorted(_folder().iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
