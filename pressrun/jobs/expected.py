"""Expected results of the queries, stated as SQL, for testing.

Each ``sql/<query>.sql`` file states in DuckDB SQL what the query of that name
returns over the same tables (registered as views under their table names).
The test suite runs both and compares the rows.  Queries whose result is an
estimate or is open (sketches, sentiment, free SQL, streams with open ids)
have no file and are tested against brute-force computations instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
