"""Pairing each device reading with its owner's phone reading nearest in time.

Device and phone have clocks of their own, so few readings share a millisecond.
Each owner's times are cut into periods.  Within a period, the phone readings
before and after a device reading are found by order.  Where a period has none,
the last one of an earlier period and the first of a later one step in; these
are looked up among one row per period.  A period holds at most one row for
each of its milliseconds and each device time, however many readings there
are, so no owner's readings are sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.plans.jobs import zone_frames

PERIOD_MS = 600_000
AXES = ("x", "y", "z")


def _one_per_time(readings: DataFrame) -> DataFrame:
    """One phone reading per ``email`` and time ``t``: that with the smallest axes, nulls last."""
    order = F.struct(*(c for a in AXES for c in (F.col(a).isNull().alias(f"no_{a}"), F.col(a))))
    known = readings.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    least = known.groupBy(F.col("user").alias("email"), F.col("timestamp").alias("t")).agg(F.min(order).alias("axes"))
    return least.select("email", "t", F.struct("t", *(f"axes.{a}" for a in AXES)).alias("phone"))


def nearest_readings(times: DataFrame, readings: DataFrame, period_ms: int = PERIOD_MS) -> DataFrame:
    """``email``, ``t`` and ``phone``, the reading nearest to ``t``, for each ``email`` and ``t`` of ``times``.

    ``readings`` are phone readings with their owner as ``user``.  Of two
    equally near ones the earlier counts.  Owners without any give no row, nor
    do null emails and times.
    """
    period = F.floor(F.col("t") / F.lit(period_ms)).alias("period")
    phones = _one_per_time(readings)
    asked = times.select("email", "t").dropna().distinct().withColumn("phone", F.lit(None).cast(phones.schema["phone"].dataType))
    events = phones.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True))).select("*", period)

    edges = events.groupBy("email", "period").agg(F.min("phone").alias("first"), F.max("phone").alias("last"))
    # what follows is looked up in falling order, where each row adds to what came so far; a frame that
    # reaches to the end would be read anew for every row
    by_period, by_period_back = (Window.partitionBy("email").orderBy(c) for c in (F.asc("period"), F.desc("period")))
    edges = edges.select(
        "email",
        "period",
        F.last("last", True).over(by_period.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.last("first", True).over(by_period_back.rowsBetween(Window.unboundedPreceding, -1)).alias("later"),
    )

    # a phone reading of the same time comes before the device's, so it is found as the one before
    in_period = Window.partitionBy("email", "period").orderBy("t", "asked")
    in_period_back = Window.partitionBy("email", "period").orderBy(F.desc("t"), F.desc("asked"))
    found = events.select(
        "*",
        F.last("phone", True).over(in_period.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.last("phone", True).over(in_period_back.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    ).where("asked")
    found = found.join(edges, ["email", "period"]).select(
        "email", "t", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")
    )
    before_is_near = F.col("after").isNull() | (F.col("t") - F.col("before.t") <= F.col("after.t") - F.col("t"))
    chosen = F.when(F.col("before").isNotNull() & before_is_near, F.col("before")).otherwise(F.col("after"))
    return found.select("email", "t", chosen.alias("phone")).where("phone is not null")


def nearest_phone_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trusted step-trainer reading with its owner's phone reading nearest in time."""
    zones = zone_frames(spark, tables_dir)
    owners = zones["customer_curated"].select("email", norm("serialnumber").alias("serialnumber")).dropna()
    steps = zones["step_trainer_trusted"].where(F.col("sensorreadingtime").isNotNull()).join(owners, "serialnumber")
    nearest = nearest_readings(steps.select("email", F.col("sensorreadingtime").alias("t")), zones["accelerometer_trusted"])
    nearest = nearest.withColumnRenamed("t", "sensorreadingtime")
    return steps.join(nearest, ["email", "sensorreadingtime"]).select(
        "sensorreadingtime",
        "serialnumber",
        "distancefromobject",
        "email",
        F.col("phone.t").alias("timestamp"),
        (F.col("phone.t") - F.col("sensorreadingtime")).alias("gap_ms"),
        *(F.col(f"phone.{a}").alias(f"accel_{a}") for a in AXES),
    )
