"""DuckDB statements stating what each job returns, one file per job.

Each ``NAME.sql`` runs over the input tables registered as views under their
own names and returns the rows job ``NAME`` must produce. The test suite runs
both and compares them as multisets.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
