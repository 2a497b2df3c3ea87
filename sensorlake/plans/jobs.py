"""The zone jobs and lake runs as callables of ``(spark, tables_dir)``.

``tables_dir`` holds the landing tables (``customer_landing.parquet`` and so
on).  Jobs that store zones write them under a fresh folder inside the
session's checkpoint directory (see :mod:`sensorlake.session`) and return
the stored result, read back with its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.audit import StageCounts
from sensorlake.plans import zones as Z
from sensorlake.plans.lake import AUDIT_SCHEMA, ZONE_INPUTS, Lake, LakeStopped, plan_zone
from sensorlake.schemas import LANDING_TABLES, TABLE_SCHEMAS, ZONE_TABLES
from sensorlake.session import scratch_dir
from sensorlake.sources.catalog import register_lake
from sensorlake.sources.tables import read_landing, table_path
from sensorlake.sources.zones import ZoneStore


def landing_locations(tables_dir: str) -> dict[str, tuple[str, str]]:
    """Where the landing tables are stored, for catalog registration."""
    return {n: (table_path(tables_dir, n), "parquet") for n in LANDING_TABLES}


class ZoneFrames(dict):
    """The lake tables by name; the training table is planned on first use.

    Planning the training table sketches the busy reading instants (one
    action over the two landing reading tables), so it only happens when a
    job needs that table.
    """

    def __missing__(self, name: str) -> DataFrame:
        if name != "machine_learning_curated":
            raise KeyError(name)
        busy = Z.busy_instants(self["accelerometer_landing"], self["step_trainer_landing"])
        df = Z.machine_learning_curated(
            self["step_trainer_trusted"], self["accelerometer_landing"], self["customer_curated"], hot_times=busy
        )
        self[name] = df
        return df


def zone_frames(spark: SparkSession, tables_dir: str, customers: DataFrame | None = None) -> dict[str, DataFrame]:
    """All eight lake tables as lazy DataFrames, zones computed in memory.

    ``customers`` replaces the customer landing table (for example with the
    union of several deliveries).
    """
    t = ZoneFrames(read_landing(spark, tables_dir))
    if customers is not None:
        t["customer_landing"] = customers
    t["customer_trusted"] = Z.customer_trusted(t["customer_landing"])
    t["accelerometer_trusted"] = Z.accelerometer_trusted(t["accelerometer_landing"], t["customer_trusted"])
    # Curated emails are trusted emails, so the landing readings give the same
    # curated rows and training pairs as the trusted ones, with a shorter
    # chain of dependent stages.
    t["customer_curated"] = Z.customer_curated(t["customer_trusted"], t["accelerometer_landing"])
    t["step_trainer_trusted"] = Z.step_trainer_trusted(t["step_trainer_landing"], t["customer_curated"])
    return t


def _write_one_zone(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Plan zone ``name`` over in-memory upstream zones, store it, return the stored rows.

    The two landing-to-trusted jobs count their stages (raw, consenting and
    deduplicated customers; trusted emails, readings before and after the
    owner check) while they write; the counts go into the zone's commit.
    """
    frames = zone_frames(spark, tables_dir)
    store = ZoneStore(spark, scratch_dir(spark, name))
    counts = StageCounts()
    if name in ("customer_trusted", "accelerometer_trusted"):
        df = plan_zone(name, {n: frames[n] for n in ZONE_INPUTS[name]}, counts)
    else:
        df = frames[name]
    version = store.stage(name, df)
    store.publish(name, version, {"counts": counts.values()})
    return store.read(name)


def customer_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consenting customer records, one per exact serial, stored as the trusted customer zone."""
    return _write_one_zone(spark, tables_dir, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of trusted customers, stored as the trusted accelerometer zone."""
    return _write_one_zone(spark, tables_dir, "accelerometer_trusted")


def customer_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consenting customers with readings, one per email, stored as the curated customer zone."""
    return _write_one_zone(spark, tables_dir, "customer_curated")


def step_trainer_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step readings of curated customers' devices, stored as the trusted step-trainer zone."""
    return _write_one_zone(spark, tables_dir, "step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-paired training table, stored as the curated machine-learning zone."""
    return _write_one_zone(spark, tables_dir, "machine_learning_curated")


def consenting_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer landing records with research consent, the lake's only filter, on its own."""
    return Z.consenting_customers(read_landing(spark, tables_dir)["customer_landing"])


def lake_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five jobs through stored zones; ``(table_name, row_count)`` per zone."""
    store = ZoneStore(spark, scratch_dir(spark, "lake"))
    lake = Lake(store, read_landing(spark, tables_dir))
    lake.run()
    register_lake(spark, store, landing_locations(tables_dir))
    return lake.row_counts()


def lake_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after writing (but before switching) its fourth zone, then resumed.

    The first attempt writes three zones and the data of the fourth, then
    stops before the fourth is switched on.  The resumed run with the same
    run id reuses the three committed zones, never exposes the orphaned
    version, and finishes the last two jobs.
    """
    store = ZoneStore(spark, scratch_dir(spark, "lake"))
    lake = Lake(store, read_landing(spark, tables_dir))

    def stop_at_fourth(name: str) -> None:
        if name == ZONE_TABLES[3]:
            raise LakeStopped(name)

    run_id = "resume-run"
    try:
        lake.run(run_id, before_commit=stop_at_fourth)
    except LakeStopped:
        pass
    lake.run(run_id)
    return lake.row_counts()


def zone_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage row counts of the two landing-to-trusted jobs, stored as a table.

    The two jobs run through stored zones; the counts are then taken exactly
    from their inputs and committed zones and stored as the lake's audit
    table, which is returned.
    """
    store = ZoneStore(spark, scratch_dir(spark, "lake"))
    lake = Lake(store, read_landing(spark, tables_dir))
    lake.run(zones=("customer_trusted", "accelerometer_trusted"))
    store.write("zone_row_audit", lake.audit_counts())
    return store.read("zone_row_audit", AUDIT_SCHEMA)


def catalog_zone_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register all eight lake tables; report columns and rows as seen through the catalog."""
    landing = read_landing(spark, tables_dir)
    store = ZoneStore(spark, scratch_dir(spark, "lake"))
    Lake(store, landing).run()
    names = register_lake(spark, store, landing_locations(tables_dir))
    current_db = spark.catalog.currentDatabase()
    parts = []
    for n in LANDING_TABLES + ZONE_TABLES:
        qualified = names[n]
        database = qualified.split(".")[1]
        spark.catalog.setCurrentDatabase(database)
        try:
            bare_rows = spark.sql(f"SELECT * FROM {n}")
        finally:
            spark.catalog.setCurrentDatabase(current_db)
        if bare_rows.schema != spark.table(qualified).schema:
            raise AssertionError(f"{n}: bare and qualified names resolve to different tables")
        ncols = len(bare_rows.columns)
        parts.append(
            _count_by_quoted_name(spark, qualified).select(
                F.lit(n).alias("table_name"), F.lit(ncols).cast("int").alias("column_count"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_by_quoted_name(spark: SparkSession, qualified: str) -> DataFrame:
    """``SELECT COUNT(*)`` through the quoted three-part name.

    Under ANSI mode the standard double-quoted form ``"catalog"."db"."t"`` is
    used (with ``spark.sql.ansi.doubleQuotedIdentifiers`` on while the query
    is parsed); otherwise back-quotes.
    """
    parts = qualified.split(".")
    ansi = str(spark.conf.get("spark.sql.ansi.enabled", "true")).lower() == "true"
    if not ansi:
        return spark.sql("SELECT COUNT(*) AS row_count FROM " + ".".join(f"`{p}`" for p in parts))
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.sql("SELECT COUNT(*) AS row_count FROM " + ".".join(f'"{p}"' for p in parts))
    finally:
        spark.conf.set(key, before)


def landing_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five records of each landing table as JSON text, ranked 1 to 5 within the table.

    Each table contributes ``limit(5)`` rows (a limit pushed to the scan, not a
    sort of the table).  ``to_json`` of the typed row writes dates as ISO text
    and nulls as ``null``.
    """
    t = read_landing(spark, tables_dir)
    parts = []
    for n in LANDING_TABLES:
        cols = [F.col(f.name) for f in TABLE_SCHEMAS[n].fields]
        rows = t[n].limit(5).select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))
        # number the (at most five) records through one small sorted array
        ranked = rows.agg(F.sort_array(F.collect_list("record")).alias("a")).select(
            F.posexplode("a").alias("i", "record")
        )
        parts.append(
            ranked.select(
                F.lit(n).alias("table_name"), (F.col("i") + 1).cast("int").alias("preview_rank"), "record"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

