"""Catalog registration of the lake tables.

Landing tables are declared ``IF NOT EXISTS`` over their files with typed
columns; each zone is registered as an external table at its current
version and re-pointed with ``ALTER TABLE ... SET LOCATION`` when a newer
version is committed (the switch is a catalog update, so readers move from
one complete version to the next).  Every table then answers both its bare
name and the qualified ``spark_catalog.<database>.<name>``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import SparkSession

from sensorlake.schemas import LANDING_TABLES, TABLE_SCHEMAS, ZONE_TABLES, ddl
from sensorlake.sources.zones import ZoneStore


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """The storage location of a catalog table, or None."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _bare_path(p: str) -> str:
    return p.replace("file://", "").replace("file:", "").rstrip("/")


def _same_location(a: str | None, b: str) -> bool:
    return a is not None and _bare_path(a) == _bare_path(b)


def _properties(props: dict[str, str]) -> str:
    return ", ".join(f"'{k}' = '{v}'" for k, v in sorted(props.items()))


def declare_table(
    spark: SparkSession,
    qualified: str,
    name: str,
    location: str,
    fmt: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Declare ``qualified`` over ``location`` if absent.

    A zone's table, which has ``properties``, is re-pointed if it lives
    elsewhere; any other existing table is left alone.
    """
    props = properties or {}
    if not spark.catalog.tableExists(qualified):
        tail = f" TBLPROPERTIES ({_properties(props)})" if props else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl(TABLE_SCHEMAS[name])}) "
            f"USING {fmt} LOCATION '{location}'{tail}"
        )
    elif props and not _same_location(table_location(spark, qualified), location):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({_properties(props)})")
        spark.sql(f"REFRESH TABLE {qualified}")


def register_lake(
    spark: SparkSession,
    store: ZoneStore,
    landing_locations: dict[str, tuple[str, str]],
    database: str | None = None,
) -> dict[str, str]:
    """Register the landing tables (``name -> (location, format)``) and the five zones.

    Each set of landing tables has a database of its own unless one is named,
    so two lakes in one catalog never take each other's tables.
    Returns name -> qualified name.
    """
    if database is None:
        database = f"lake_{sha256(repr(sorted(landing_locations.items())).encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{database}")
    names: dict[str, str] = {}
    for n in LANDING_TABLES:
        qualified = f"spark_catalog.{database}.{n}"
        location, fmt = landing_locations[n]
        declare_table(spark, qualified, n, location, fmt)
        names[n] = qualified
    for n in ZONE_TABLES:
        qualified = f"spark_catalog.{database}.{n}"
        commit = store.compact(n)
        props = {"sensorlake.zone": n, "sensorlake.commit": str(commit.seq)}
        declare_table(spark, qualified, n, store.current_path(n), store.fmt, props)
        names[n] = qualified
    return names
