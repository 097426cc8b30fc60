"""Named jobs over a table folder.

Every public function here takes ``(spark, tables_dir)`` -- a session and a
folder holding ``ball_events``, ``feed_records`` and ``match_docs`` as
``<name>.parquet`` -- and returns a DataFrame. Reference SQL that states what a
job returns sits beside its module as ``<job>.sql`` and can be loaded with
:func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect, tables as views) of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
