"""Reference SQL of the queries, for checking results with another engine.

Each ``sql/<query>.sql`` states what one query returns, over the landing
tables registered as views under their own names.  It is plain SQL that
DuckDB runs as is; the tests compare every query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    base = resources.files("sensorlake.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in base.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (resources.files("sensorlake.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
