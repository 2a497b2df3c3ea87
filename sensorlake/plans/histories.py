"""Customer records over time: their periods, and the readings that consent covered when they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm, survivor_order
from sensorlake.operators.dedup import keep_survivor
from sensorlake.schemas import CUSTOMER_COLUMNS, TABLE_SCHEMAS
from sensorlake.session import checkpoint_root, scratch_dir
from sensorlake.sources.tables import read_customer_delivery, read_table
from sensorlake.sources.zones import ZoneStore

DELIVERIES = ("customer_landing", "customer_landing_delta", "customer_landing_delta_2")
VERSIONS = "customer_versions"
STATE = [c for c in CUSTOMER_COLUMNS if c not in ("serialnumber", "lastupdatedate")]


def device_versions(customers: DataFrame) -> DataFrame:
    """One record per device (normalised serial) and update time, by the survivor rule; both must be known."""
    known = customers.where(F.col("serialnumber").isNotNull() & F.col("lastupdatedate").isNotNull())
    return keep_survivor(known.select(*CUSTOMER_COLUMNS), [norm("serialnumber"), "lastupdatedate"], survivor_order())


def history_store(spark: SparkSession, root: str) -> ZoneStore:
    """The stored history under ``root``: every version that some delivery brought."""
    return ZoneStore(spark, root, fmt="parquet", schemas={VERSIONS: TABLE_SCHEMAS["customer_landing"]})


def add_delivery(store: ZoneStore, delivery: DataFrame) -> bool:
    """Add the versions that the history lacks; False, and no commit, if it has them all.

    Rows are only ever added.  The survivor rule picks among all versions of
    one time when the history is read, so the order of deliveries is free.
    """
    base = store.current(VERSIONS)
    versions = device_versions(delivery)
    if base is None:
        store.write(VERSIONS, versions, seq=1)
        return True
    checkpoint_root(store.spark)  # makes sure that there is a folder for checkpoints
    new = versions.subtract(store.read_commit(VERSIONS, base)).checkpoint()
    if new.isEmpty():
        return False
    store.update(VERSIONS, new, [], base=base)
    return True


def record_periods(versions: DataFrame) -> DataFrame:
    """The periods in which a device's record stayed the same, from ``valid_from`` to before ``valid_to``."""
    by_time = Window.partitionBy("serialnumber").orderBy("valid_from")
    states = device_versions(versions).select(
        norm("serialnumber").alias("serialnumber"), F.col("lastupdatedate").alias("valid_from"), F.struct(*STATE).alias("state")
    )
    before = F.lag("state").over(by_time)
    starts = states.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("starts")
    return starts.select(
        "serialnumber", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *(f"state.{c}" for c in STATE)
    )


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each device's customer record with its period, over all deliveries."""
    store = history_store(spark, scratch_dir(spark, "customer-history"))
    for name in DELIVERIES:
        add_delivery(store, read_customer_delivery(spark, tables_dir, name))
    return record_periods(store.read(VERSIONS))


def consent_periods(customers: DataFrame) -> DataFrame:
    """When research consent held for each normalised email: from ``since`` to before ``until`` (null: still).

    The record current at a time decides, whichever device it names.  Consent
    counts from its own time on, if that is later than the record's.
    """
    known = customers.withColumn("email", norm("email")).where("email is not null and lastupdatedate is not null")
    records = keep_survivor(known, ["email", "lastupdatedate"], survivor_order())
    until = F.lead("lastupdatedate").over(Window.partitionBy("email").orderBy("lastupdatedate"))
    since = F.greatest("lastupdatedate", "sharewithresearchasofdate")
    periods = records.select("email", since.alias("since"), until.alias("until"), "sharewithresearchasofdate")
    return periods.where("sharewithresearchasofdate > 0 and (until is null or since < until)").drop("sharewithresearchasofdate")


def readings_under_consent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings taken while their owner's research consent held.

    A later withdrawal doesn't remove earlier readings, and later consent
    doesn't admit them.
    """
    first, *later = (read_customer_delivery(spark, tables_dir, name) for name in DELIVERIES)
    for delivery in later:
        first = first.unionByName(delivery)
    periods = consent_periods(first)
    readings = read_table(spark, tables_dir, "accelerometer_landing").withColumn("user", norm("user"))
    taken = readings["timestamp"]
    held = (taken >= periods["since"]) & (periods["until"].isNull() | (taken < periods["until"]))
    return readings.join(periods, (readings["user"] == periods["email"]) & held, "left_semi").select("user", "timestamp", "x", "y", "z")
