"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables registered
as views under their names; tests run it and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
