"""Reference SQL (DuckDB dialect) stating exactly what the exact-answer jobs return.

Each ``sql/<job>.sql`` file computes the job's result directly from the stored
tables, registered as views under their table names.  They serve as
independent checks of the Spark jobs; jobs whose results are learned (model
fits) or approximate have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
