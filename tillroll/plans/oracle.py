"""SQL statements that state what the reports return, one ``.sql`` file per report.

They are written for DuckDB over one view per store table, named like the table, and use the reports'
default parameters. The tests run each statement beside its Spark report and compare the rows.
Reports on lateness and on first and repeat buying have no statement; they are tested against
plain Python instead.
"""

from __future__ import annotations

from importlib import resources


# Packages whose folders hold a ``.sql`` file beside the code of each report.
SQL_PACKAGES = ("tillroll.sources", "tillroll.operators", "tillroll.plans")


def oracle_queries() -> dict[str, str]:
    """Report name to SQL text, for every ``.sql`` file beside the report code."""
    found: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for item in sorted(resources.files(package).iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                found[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return found
