"""DataFrame -> DataFrame building blocks of the jobs."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def read_sql(name: str) -> str:
    """Reference SQL stored beside the operators as ``<name>.sql``.

    Each file states, over views named after the source tables, what one query
    returns with its default parameters; the tests compare the query with it.
    """
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
