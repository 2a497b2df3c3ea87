"""The five zone transforms, as pure functions from DataFrames to a DataFrame.

::

    customer_landing                                  -> customer_trusted
    accelerometer_landing + customer_trusted          -> accelerometer_trusted
    customer_trusted      + accelerometer_trusted     -> customer_curated
    step_trainer_landing  + customer_curated          -> step_trainer_trusted
    step_trainer_trusted  + accelerometer_trusted
                          + customer_curated          -> machine_learning_curated

Each function only declares its plan; Catalyst prunes columns down to the
scan and Spark picks the join strategies.  Storage, auditing and scheduling
live in ``sensorlake.plans.lake``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm, survivor_order
from sensorlake.operators.dedup import keep_survivor
from sensorlake.operators.joins import salted_equi_join, semi_join
from sensorlake.operators.skew import hot_join_keys
from sensorlake.operators.projections import fold_column_names, prefix_columns, require_columns
from sensorlake.schemas import (
    CUSTOMER_COLUMNS,
    MACHINE_LEARNING_COLUMNS,
    STEP_TRAINER_COLUMNS,
)

READING_VALUES = ("timestamp", "x", "y", "z")  # what a reading holds besides its owner


def consenting_customers(customers: DataFrame) -> DataFrame:
    """Customer rows whose research-consent marker is a positive time."""
    require_columns(customers, CUSTOMER_COLUMNS, "customer table")
    return customers.where(F.col("sharewithresearchasofdate") > 0).select(*CUSTOMER_COLUMNS)


def customer_trusted(customer_landing: DataFrame) -> DataFrame:
    """Consenting customer records, one per exact serial number.

    The consent filter runs before the dedup, so a newer record without
    consent never cancels an older one with it.  Serials are compared exactly
    (case and spaces count) and all null serials form one group.
    """
    return keep_survivor(consenting_customers(customer_landing), ["serialnumber"], survivor_order())


def trusted_email_keys(customers: DataFrame) -> DataFrame:
    """Distinct normalised emails of a customer table (one column ``email``)."""
    return customers.select(norm("email").alias("email")).distinct()


def accelerometer_trusted(
    accelerometer_landing: DataFrame, customer_trusted_df: DataFrame, values: Sequence[str] = READING_VALUES
) -> DataFrame:
    """Readings whose normalised owner is the normalised email of a trusted customer.

    A left semi join: duplicates of a reading stay, a reading never multiplies
    however many customers share its email, and ``user`` comes out normalised.

    Only the owner decides, so readings may be summed up per owner first, which
    leaves fewer rows to join; ``values`` then names the columns they have.
    The first of them should differ among the rows of an owner.
    """
    return accelerometer_trusted_by_keys(accelerometer_landing, trusted_email_keys(customer_trusted_df), values)


def accelerometer_trusted_by_keys(
    accelerometer_landing: DataFrame, email_keys: DataFrame, values: Sequence[str] = READING_VALUES
) -> DataFrame:
    """``accelerometer_trusted`` given the one-column table of trusted emails."""
    require_columns(accelerometer_landing, ("user", *values), "accelerometer table")
    readings = accelerometer_landing.select(norm("user").alias("user"), *values)
    return semi_join(readings, readings["user"], email_keys, spread=readings[values[0]])


def customer_curated(customer_trusted_df: DataFrame, accelerometer_trusted_df: DataFrame) -> DataFrame:
    """Consenting trusted customers with readings, one row per normalised email.

    The consent check is repeated so the job stays right when run alone on a
    stale trusted zone.  The reading owners are deduplicated map-side before
    the semi join, so the fact table contributes one row per owner.

    Every email kept here is itself a trusted email, so passing the landing
    readings instead of the trusted ones gives the same rows; it lets Spark
    reduce the readings to their owners without waiting for the customer
    dedup.
    """
    customers = consenting_customers(customer_trusted_df.withColumn("email", norm("email")))
    owners = accelerometer_trusted_df.select(norm("user").alias("owner"))
    with_readings = semi_join(customers, customers["email"], owners)
    return keep_survivor(with_readings, ["email"], survivor_order())


def step_trainer_trusted(step_trainer_landing: DataFrame, customer_curated_df: DataFrame) -> DataFrame:
    """Step readings of devices whose normalised serial belongs to a curated customer.

    Column names are folded to lower case first, as raw JSON may spell them in
    camel case.  ``serialnumber`` comes out normalised; duplicates stay.
    """
    steps = fold_column_names(step_trainer_landing)
    require_columns(steps, STEP_TRAINER_COLUMNS, "step-trainer table")
    steps = steps.select("sensorreadingtime", norm("serialnumber").alias("serialnumber"), "distancefromobject")
    serials = customer_curated_df.select(norm("serialnumber").alias("serial"))
    return semi_join(steps, steps["serialnumber"], serials, spread=steps["sensorreadingtime"])


def curated_readings(
    accelerometer_trusted_df: DataFrame, customer_curated_df: DataFrame, values: Sequence[str] = READING_VALUES
) -> DataFrame:
    """Trusted readings whose normalised owner is a curated customer's email.

    ``values`` names the columns of readings that were summed up first, as in :func:`accelerometer_trusted`.
    """
    readings = fold_column_names(accelerometer_trusted_df).select(norm("user").alias("user"), *values)
    emails = customer_curated_df.select(norm("email").alias("email"))
    return semi_join(readings, readings["user"], emails, spread=readings[values[0]])


def busy_instants(
    accelerometer: DataFrame, step_trainer: DataFrame, pairs_per_task: int = 2_000_000
) -> DataFrame | None:
    """Reading instants with too many pairs for one task of the time join, and how to split them; see
    :func:`sensorlake.operators.skew.hot_join_keys`.
    """
    return hot_join_keys(
        fold_column_names(accelerometer).select("timestamp"),
        fold_column_names(step_trainer).select("sensorreadingtime"),
        pairs_per_task=pairs_per_task,
    )


def machine_learning_curated(
    step_trainer_trusted_df: DataFrame,
    accelerometer_trusted_df: DataFrame,
    customer_curated_df: DataFrame,
    hot_times: DataFrame | None = None,
    same_owner: bool = False,
) -> DataFrame:
    """Pair every step reading with every curated accelerometer reading of equal time.

    Curated emails are trusted emails, so landing readings may be passed in
    place of ``accelerometer_trusted_df`` with the same result.

    Time alone decides: one customer's device pairs with other customers'
    readings taken at the same millisecond, and m and n rows at one instant
    give m x n rows.  The join runs on the ``bigint`` times (null never
    matches); both times are output as decimal text.  ``hot_times``, a
    table from :func:`sensorlake.operators.skew.hot_join_keys`,
    spreads the pairs of busy instants over several tasks.
    ``same_owner=True`` adds the condition that the device belongs to the
    reading's owner, which bounds the output by the readings.
    """
    steps = fold_column_names(step_trainer_trusted_df).select(
        F.col("sensorreadingtime").alias("__t"),
        "sensorreadingtime",
        norm("serialnumber").alias("serialnumber"),
        "distancefromobject",
    ).where(F.col("__t").isNotNull())
    readings = (
        curated_readings(accelerometer_trusted_df, customer_curated_df)
        .where(F.col("timestamp").isNotNull())
        .select(F.col("timestamp").alias("__a_t"), F.col("user").alias("join_email"), "timestamp", "x", "y", "z")
    )
    # The measurement columns get their prefix before the join, so no name can
    # clash with a step-trainer column.
    readings = prefix_columns(readings, "accel_", keep=("__a_t", "join_email", "timestamp"))
    if same_owner:
        # The owner's device joins the key: each reading meets only the step
        # rows of its owner's serial at that time, so the output is bounded
        # by the readings instead of growing with m x n at busy instants.
        owners = customer_curated_df.select(
            norm("email").alias("__owner_email"), norm("serialnumber").alias("__owner_serial")
        ).where(F.col("__owner_serial").isNotNull())
        readings = readings.join(owners, readings["join_email"] == owners["__owner_email"], "inner")
        pairs = readings.join(
            steps,
            (readings["__a_t"] == steps["__t"]) & (readings["__owner_serial"] == steps["serialnumber"]),
            "inner",
        )
    else:
        pairs = salted_equi_join(readings, "__a_t", steps, "__t", hot_times)
    return pairs.select(
        F.col("sensorreadingtime").cast("string").alias("sensorreadingtime"),
        "serialnumber",
        "distancefromobject",
        "join_email",
        F.col("timestamp").cast("string").alias("timestamp"),
        "accel_x",
        "accel_y",
        "accel_z",
    ).select(*MACHINE_LEARNING_COLUMNS)
