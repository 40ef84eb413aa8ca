"""End-to-end jobs: people merge, tagging and recording analysis.

``sql/`` holds DuckDB statements that state the results of several jobs
directly over the raw tables (registered as views under their table names);
the tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files(__name__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text()
