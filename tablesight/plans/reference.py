"""Reference SQL for the jobs: plain DuckDB-dialect SQL over the same tables
(registered as views under their table names). Each file states what a job
returns; tests run both and compare the results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


# Jobs whose output has one free-worded text column (a message or caption):
# their reference SQL states every other column.
FREE_TEXT_COLUMNS = {"profile_report": "message", "chart_catalog": "caption"}


def partial_reference_sql(name: str) -> str | None:
    path = SQL_DIR / "partial" / f"{name}.sql"
    return path.read_text() if path.exists() else None
