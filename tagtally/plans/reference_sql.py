"""Reference SQL for the batch reports, one ``sql/<report>.sql`` file each.

The files state, in plain SQL over views named after the catalog tables, what
a report returns.  The test suite runs them on DuckDB and compares the rows
with the Spark result; they are a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Reports that have a reference query."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The reference query of one report."""
    return (SQL_DIR / f"{name}.sql").read_text()
