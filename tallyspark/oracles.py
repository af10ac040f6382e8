"""Reference SQL for the queries whose result SQL can state exactly.

Each ``plans/sql/<query>.sql`` file is DuckDB SQL over the input tables registered as views
under their table names. The tests run both the Spark job and the SQL and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """{query name: SQL text} for every SQL file shipped with the plans."""
    folder = resources.files("tallyspark.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
