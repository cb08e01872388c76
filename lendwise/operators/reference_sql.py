"""Reference SQL kept beside the operators.

Each ``<report>.sql`` file in this folder states, in plain SQL over the
tables registered under their own names, what the report of that name
returns with its default parameters. The test suite runs them on DuckDB
and compares the results with the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
