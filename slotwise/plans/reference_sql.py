"""Reference SQL for the jobs, as independent statements of their results.

Each ``sql/<job>.sql`` file states in plain DuckDB-compatible SQL what
the job of the same name returns with its default parameters, over views
named after the tables.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("slotwise.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(job: str) -> str:
    return (resources.files("slotwise.plans") / "sql" / f"{job}.sql").read_text(encoding="utf-8")
