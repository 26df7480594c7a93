"""Plain SQL statements of what some jobs return, used to test them.

Each ``.sql`` file beside an operator module states one job's result over
the input tables registered as views under their own names.  The SQL runs
unchanged on DuckDB, which makes it an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every job that has a statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*/sql/*.sql"))}
