"""Reference SQL, one file per query under ``sql/``: what each job computes, stated
as plain SQL over the stored tables (registered as views under their table names). The
test suite runs it in DuckDB and compares it with the Spark job's result."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
