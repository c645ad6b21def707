"""End-to-end reports, each a function from DataFrames to a lazy DataFrame.

Many reports have a companion `<report>.sql` file in this folder: the same
result written as plain DuckDB SQL over the raw tables (registered as views
under their table names). The SQL is an independent statement of what the
report returns and is used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of report `name`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reports_with_sql() -> list[str]:
    """Names of the reports that have a SQL statement beside them."""
    return sorted(
        p.name.removesuffix(".sql") for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
