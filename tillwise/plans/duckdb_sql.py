"""The warehouse queries written again in DuckDB SQL: an independent statement
of what each query returns, run by another engine over the same raw tables
(registered as views under their names). The tests compare the Spark jobs
with these statements row for row.

``staged_tables.sql`` defines the staged tables and the star schema as a WITH
list; each ``<query>.sql`` is the final SELECT appended to it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_sql(name: str) -> str:
    """Full SQL of query ``name``: the shared WITH list plus its final SELECT."""
    prefix = (SQL_DIR / "staged_tables.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prefix}\n{body}"


def duckdb_queries() -> dict[str, str]:
    """Every query that has a DuckDB statement, by name."""
    return {p.stem: duckdb_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "staged_tables"}
