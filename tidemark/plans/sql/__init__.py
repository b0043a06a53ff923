"""Reference SQL for the jobs, one file per job, named after the job.

Each file states in plain SQL (DuckDB dialect) what its job returns over
the landed tables registered as views under their own names; tests run the
SQL and the job on the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
