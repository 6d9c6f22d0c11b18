"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query in ``sql/``.

Each file is a single SELECT over the input tables registered as views under
their own names; it restates the query's rules in plain SQL so the Spark job
can be compared with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


def report_sql() -> dict[str, str]:
    """Report name to reference SQL computing the report without its run time column."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted((SQL_DIR / "reports").glob("*.sql"))}
