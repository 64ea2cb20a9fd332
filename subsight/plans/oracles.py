"""Reference SQL of the reports, one ``<report>.sql`` file per report in
``plans/sql``. Each states the report in plain SQL over views named after
the raw tables, in the literal form (range joins, cross joins, NOT IN), and
serves as an independent check of the Spark plans."""

from __future__ import annotations

from importlib import resources


def report_sql() -> dict[str, str]:
    """Report name -> SQL text, for every report that has reference SQL."""
    folder = resources.files("subsight.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
