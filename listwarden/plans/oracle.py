"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file computes, over the landed tables registered as
views under their table names, the exact rows its query returns. The tests
run both and compare; the SQL is a specification, never an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every query with reference SQL, by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
