"""Bringing stored zones up to date after a new customer delivery.

A delivery of customer records changes which customers are trusted and
curated.  Instead of rebuilding the lake over all deliveries, each zone is
refreshed from its stored version and the change of the zone it depends on,
which is read from the parts that the last refresh of that zone committed:

* ``customer_trusted``: survivors of (stored rows of the touched serials +
  consenting delivered rows) replace the touched serials' rows; untouched
  serials keep their row.  The survivor order is total, so the survivor of a
  union is the survivor of the survivors, and applying a delivery twice
  changes nothing.
* ``accelerometer_trusted``: drop readings of emails that left the trusted
  set, add landing readings of emails that joined it.
* ``customer_curated``: recompute only emails whose trusted rows changed.
* ``step_trainer_trusted``: drop and add readings by the serials that left
  or joined the curated set.
* ``machine_learning_curated``: drop pairs of removed owners or devices; add
  pairs of added readings with all step rows and of kept readings with added
  step rows.  Every new pair is formed exactly once.

Each zone is updated in place of a rewrite: the refresh writes a segment of
added rows and tombstones of removed keys, and commits a version that lists
them with the previous parts (see :meth:`ZoneStore.update`).  Readers keep
the old version until that commit; the commit records the versions of the
zones it was built from, so a refresh that stopped part-way is finished by the
next one, and one with nothing new commits nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.keys import consents, norm, survivor_order
from sensorlake.operators.dedup import keep_survivor
from sensorlake.operators.joins import anti_join, semi_join
from sensorlake.plans import zones as Z
from sensorlake.plans.lake import ZONE_INPUTS, Lake
from sensorlake.plans.reports import latest_version
from sensorlake.schemas import CUSTOMER_COLUMNS, ZONE_TABLES
from sensorlake.session import scratch_dir
from sensorlake.sources.tables import read_customer_delivery, read_landing
from sensorlake.sources.zones import Moved, ZoneStore


def _keys(df: DataFrame, expr, name: str = "k") -> DataFrame:
    return df.select(expr.alias(name)).where(F.col(name).isNotNull()).distinct()


def _minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys of ``a`` not in ``b`` (both one-column key tables)."""
    return a.subtract(b)


def _changed_keys(customers: Moved, column: str) -> tuple[DataFrame, DataFrame]:
    """Normalised keys that left a customer zone and those that joined it.

    Only keys of rows that moved can have; they are looked up in the other
    version, since another row may hold the same key.
    """

    def absent(moved: DataFrame, version: DataFrame) -> DataFrame:
        keys = _keys(moved, norm(column))
        return _held(_minus(keys, _keys(semi_join(version, norm(version[column]), keys), norm(column))))

    return absent(customers.lost, customers.after), absent(customers.gained, customers.before)


def _held(df: DataFrame) -> DataFrame:
    """Keep a table of changed keys (memory, then disk) while one update writes.

    Such a table feeds both the tombstones and the added rows of an update,
    so it is computed once instead of once per write; ``refresh_lake``
    releases it after the update.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Change:
    """What one refresh does to a zone: rows to add, keys to remove, key tables held meanwhile."""

    added: DataFrame | None
    removed: list[tuple[str, DataFrame, bool]]
    held: list[DataFrame] = field(default_factory=list)


def customer_trusted_change(stored: DataFrame, delivery: DataFrame) -> Change:
    """New survivors of the serials the delivery touches replace those serials' stored rows."""
    incoming = Z.consenting_customers(delivery)
    touched = incoming.select(F.col("serialnumber").alias("__s")).distinct()
    hit = stored.join(touched, stored["serialnumber"].eqNullSafe(touched["__s"]), "left_semi").select(*CUSTOMER_COLUMNS)
    merged = keep_survivor(hit.unionByName(incoming), ["serialnumber"], survivor_order()).select(*CUSTOMER_COLUMNS)
    new = _held(merged.exceptAll(hit))
    return Change(new, [("serialnumber", new.select("serialnumber"), True)], [new])


def merge_customer_trusted(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """The trusted customer zone after merging ``delivery`` into ``stored``, as one table."""
    change = customer_trusted_change(stored, delivery)
    [(_, touched, _)] = change.removed
    touched = touched.withColumnRenamed("serialnumber", "__s")
    kept = stored.join(touched, stored["serialnumber"].eqNullSafe(touched["__s"]), "left_anti")
    return kept.select(*CUSTOMER_COLUMNS).unionByName(change.added)


def accelerometer_trusted_change(landing: DataFrame, trusted: Moved, arrived: DataFrame | None = None) -> Change:
    """Readings of emails that joined the trusted set come in; those of emails that left go.

    ``arrived`` are the landing readings (all in ``landing`` too) that the zone
    hasn't seen yet; those of emails trusted before and after come in as well.
    """
    removed, added = _changed_keys(trusted, "email")
    rows = Z.accelerometer_trusted_by_keys(landing, added)
    if arrived is not None:
        others = anti_join(arrived, norm(arrived["user"]), added)
        rows = rows.unionByName(Z.accelerometer_trusted(others, trusted.after))
    return Change(rows, [("user", removed, False)], [removed, added])


def customer_curated_change(
    trusted: Moved,
    readings: DataFrame,
    arrived: DataFrame | None = None,
    curated: DataFrame | None = None,
) -> Change:
    """Emails whose trusted rows changed are recomputed.

    ``readings`` may be the trusted readings or the landing readings: every
    candidate email is a trusted email, so both give the same owners.  With
    ``arrived``, the readings not seen yet, their owners that aren't ``curated``
    so far are recomputed too.
    """
    lost, gained = trusted.lost.select(*CUSTOMER_COLUMNS), trusted.gained.select(*CUSTOMER_COLUMNS)
    changed = lost.exceptAll(gained).unionByName(gained.exceptAll(lost)).select(norm("email").alias("__e"))
    if arrived is not None:
        changed = changed.unionByName(_minus(_keys(arrived, norm("user"), "__e"), _keys(curated, norm("email"), "__e")))
    touched = _held(changed.distinct())
    after = trusted.after.select(*CUSTOMER_COLUMNS)
    candidates = after.join(touched, norm(after["email"]).eqNullSafe(touched["__e"]), "left_semi")
    owners = readings.select(norm("user").alias("user"))
    readers = semi_join(owners, F.col("user"), touched.where(F.col("__e").isNotNull()))
    return Change(Z.customer_curated(candidates, readers), [("email", touched, True)], [touched])


def step_trainer_trusted_change(landing: DataFrame, curated: Moved, arrived: DataFrame | None = None) -> Change:
    """Step rows of serials that joined the curated set come in; those of serials that left go.

    ``arrived`` are the landing rows (all in ``landing`` too) that the zone hasn't seen yet.
    """
    removed, added = _changed_keys(curated, "serialnumber")
    rows = Z.step_trainer_trusted(landing, added.withColumnRenamed("k", "serialnumber"))
    if arrived is not None:
        others = anti_join(arrived, norm(arrived["serialnumber"]), added)
        rows = rows.unionByName(Z.step_trainer_trusted(others, curated.after))
    return Change(rows, [("serialnumber", removed, False)], [removed, added])


def machine_learning_curated_change(
    readings: DataFrame,
    steps_after: DataFrame,
    curated: Moved,
    hot_times: DataFrame | None = None,
    readings_arrived: DataFrame | None = None,
    steps_arrived: DataFrame | None = None,
) -> Change:
    """Pairs of removed owners or devices go; new pairs are formed exactly once.

    New readings pair with all step rows; kept readings pair with new step
    rows.  Pairs of kept readings with kept step rows are already stored.
    ``readings`` may be the trusted or the landing readings: only readings of
    curated (hence trusted) emails can pair.  ``readings`` are those that the
    table has seen; landing rows of both kinds that it hasn't are given as
    ``readings_arrived`` and ``steps_arrived``.
    """
    e_removed, e_added = _changed_keys(curated, "email")
    s_removed, s_added = _changed_keys(curated, "serialnumber")
    readings_added = semi_join(readings, norm(readings["user"]), e_added)
    readings_kept = anti_join(readings, norm(readings["user"]), e_added)
    steps_added = semi_join(steps_after, norm(steps_after["serialnumber"]), s_added)
    if readings_arrived is not None:
        readings_added = readings_added.unionByName(readings_arrived)
    if steps_arrived is not None:
        others = anti_join(steps_arrived, norm(steps_arrived["serialnumber"]), s_added)
        steps_added = steps_added.unionByName(Z.step_trainer_trusted(others, curated.after))
    new_readings_pairs = Z.machine_learning_curated(steps_after, readings_added, curated.after, hot_times=hot_times)
    new_steps_pairs = Z.machine_learning_curated(steps_added, readings_kept, curated.after, hot_times=hot_times)
    return Change(
        new_readings_pairs.unionByName(new_steps_pairs),
        [("join_email", e_removed, False), ("serialnumber", s_removed, False)],
        [e_removed, e_added, s_removed, s_added],
    )


def refresh_lake(
    lake: Lake, delivery: DataFrame | None = None, upto: str = ZONE_TABLES[-1], info: dict | None = None
) -> list[str]:
    """Refresh the stored zones in dependency order, up to and including ``upto``; the names of those committed.

    ``delivery`` holds new customer records if the lake's landing tables are
    given as they are.  Landing tables in the store may have grown, each by any
    rows: what a zone hasn't seen of them is found from their commits.

    Every commit records the versions of the tables that it was built from, and
    ``info``.  A zone is brought from those to the current ones, so a refresh
    that stopped, or was left out for a delivery, is made up for by the next
    one, and a zone whose inputs stand where they were is left alone.  A zone is
    updated in place (a segment of added rows and tombstones of removed
    keys), not rewritten.
    """
    store, committed = lake.store, []
    for name in ZONE_TABLES[: ZONE_TABLES.index(upto) + 1]:
        current = store.current(name)
        built_from = current.info.get("inputs", {})
        inputs = lake.stored_inputs(name)
        if inputs and all(built_from.get(n) == c.seq for n, c in inputs.items()):
            continue

        def before(table: str) -> DataFrame:
            if table in lake.landing:
                return lake.landing[table]
            return store.read_commit(table, store.commit_at(table, built_from[table]))

        def after(table: str) -> DataFrame:
            return lake.landing[table] if table in lake.landing else store.read_commit(table, inputs[table])

        def moved(table: str) -> Moved:
            return store.moved(table, store.commit_at(table, built_from[table]), inputs[table])

        def arrived(table: str) -> DataFrame | None:
            return None if table in lake.landing else store.added_since(table, built_from[table], inputs[table])

        new_rows = [rows for n in inputs if n.endswith("_landing") and (rows := arrived(n)) is not None]
        if name == "customer_trusted":
            incoming = delivery if "customer_landing" in lake.landing else arrived("customer_landing")
            change = customer_trusted_change(store.read_commit(name, current), incoming)
        elif name == "accelerometer_trusted":
            change = accelerometer_trusted_change(
                after("accelerometer_landing"),
                moved("customer_trusted"),
                arrived("accelerometer_landing"),
            )
        elif name == "customer_curated":
            change = customer_curated_change(
                moved("customer_trusted"),
                after("accelerometer_landing"),
                arrived("accelerometer_landing"),
                store.read_commit(name, current),
            )
        elif name == "step_trainer_trusted":
            change = step_trainer_trusted_change(
                after("step_trainer_landing"),
                moved("customer_curated"),
                arrived("step_trainer_landing"),
            )
        else:
            change = machine_learning_curated_change(
                before("accelerometer_landing"),
                after("step_trainer_trusted"),
                moved("customer_curated"),
                lake.busy_instants(),
                arrived("accelerometer_landing"),
                arrived("step_trainer_landing"),
            )
        try:
            changed = bool(new_rows) or any(not keys.isEmpty() for keys in change.held)
            if changed or inputs:  # without a change, only the versions of the inputs are recorded anew
                recorded = dict(info or {}, inputs={n: c.seq for n, c in inputs.items()})
                added, removed = (change.added, change.removed) if changed else (None, [])
                store.update(name, added, removed, recorded, current)
                committed.append(name)
        finally:
            for keys in change.held:
                keys.unpersist()
    return committed


def _built_lake(spark: SparkSession, tables_dir: str) -> Lake:
    lake = Lake(ZoneStore(spark, scratch_dir(spark, "lake")), read_landing(spark, tables_dir))
    lake.run()
    return lake


def _refreshed(spark: SparkSession, tables_dir: str, zone: str) -> DataFrame:
    lake = Lake(ZoneStore(spark, scratch_dir(spark, "lake")), read_landing(spark, tables_dir))
    lake.run(zones=ZONE_TABLES[: ZONE_TABLES.index(zone) + 1])
    refresh_lake(lake, read_customer_delivery(spark, tables_dir), upto=zone)
    return lake.store.read(zone)


def customer_trusted_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trusted customer zone after merging the later delivery into it."""
    return _refreshed(spark, tables_dir, "customer_trusted")


def accelerometer_trusted_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trusted accelerometer zone brought up to date after the later delivery."""
    return _refreshed(spark, tables_dir, "accelerometer_trusted")


def customer_curated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated customer zone brought up to date after the later delivery."""
    return _refreshed(spark, tables_dir, "customer_curated")


def step_trainer_trusted_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trusted step-trainer zone brought up to date after the later delivery."""
    return _refreshed(spark, tables_dir, "step_trainer_trusted")


def machine_learning_curated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated training table brought up to date after the later delivery."""
    return _refreshed(spark, tables_dir, "machine_learning_curated")


def lake_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all five zones after the later delivery; stopped once and resumed.

    The first attempt stops after refreshing two zones; the next one finds
    them up to date and finishes the other three.  Returns row counts per zone.
    """
    return refreshed_lake(spark, tables_dir).row_counts()


def refreshed_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """A stored lake built from the landing tables and refreshed with the later delivery, in two steps."""
    lake = _built_lake(spark, tables_dir)
    delivery = read_customer_delivery(spark, tables_dir)
    refresh_lake(lake, delivery, upto="accelerometer_trusted")
    refresh_lake(lake, delivery)
    return lake


def zone_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the parts that refreshes left in the stored zones; rows and files of each zone.

    Returns ``table_name``, ``row_count``, ``files_before`` and ``files_after``.
    """
    lake = refreshed_lake(spark, tables_dir)
    before = {n: lake.store.files(n)[0] for n in ZONE_TABLES}
    for name in ZONE_TABLES:
        lake.store.compact(name)
    files = [(n, before[n], lake.store.files(n)[0]) for n in ZONE_TABLES]
    counted = spark.createDataFrame(files, "table_name string, files_before bigint, files_after bigint")
    return lake.row_counts().join(counted, "table_name").select("table_name", "row_count", "files_before", "files_after")


# --- change reports -------------------------------------------------------------


def _old_and_new_versions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current record per normalised serial before and after the delivery, touched serials only."""
    landing = read_landing(spark, tables_dir)["customer_landing"]
    delivery = read_customer_delivery(spark, tables_dir)
    touched = _keys(delivery, norm("serialnumber"), "__t")
    before = semi_join(landing, norm(landing["serialnumber"]), touched)
    old = latest_version(before)
    new = latest_version(before.unionByName(semi_join(delivery, norm(delivery["serialnumber"]), touched)))
    return old, new


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose current record is new or changed with the later delivery."""
    old, new = _old_and_new_versions(spark, tables_dir)
    o = old.select(*[F.col(c).alias("o_" + c) for c in CUSTOMER_COLUMNS])
    j = new.join(o, new["serialnumber"] == o["o_serialnumber"], "left")
    same = None
    for c in CUSTOMER_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col("o_" + c))
        same = eq if same is None else (same & eq)
    return j.where(F.col("o_serialnumber").isNull() | ~same).select(
        "serialnumber",
        F.when(F.col("o_serialnumber").isNull(), "inserted").otherwise("updated").alias("change"),
        F.col("o_lastupdatedate").alias("old_update"),
        F.col("lastupdatedate").alias("new_update"),
    )


def consent_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose current record gained or lost research consent with the later delivery."""
    old, new = _old_and_new_versions(spark, tables_dir)
    o = old.select(F.col("serialnumber").alias("o_serial"), consents().alias("consent_before"))
    n = new.select("serialnumber", consents().alias("consent_after"))
    j = n.join(o, n["serialnumber"] == o["o_serial"], "left")
    before = F.coalesce(F.col("consent_before"), F.lit(False))
    return j.where(before != F.col("consent_after")).select(
        "serialnumber", before.alias("consent_before"), "consent_after"
    )
