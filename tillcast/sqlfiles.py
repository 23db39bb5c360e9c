"""Result SQL kept beside the operators: what a query returns, stated for another engine.

Each ``<name>.sql`` file states, in plain SQL over the stored tables, what
the query of that name returns.  The tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every result SQL file in the package, by query name."""
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def result_sql(name: str) -> str:
    """The result SQL of query ``name``."""
    return sql_files()[name].read_text(encoding="utf-8")
