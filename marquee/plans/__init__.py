"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``, reads the input
tables of that folder and returns a lazy DataFrame.  SQL files beside a module
state the same result for an independent engine and are used by the tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
