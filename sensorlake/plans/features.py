"""Both sensors as model-ready rows, one for each customer and ten seconds.

Phone and device readings are summed up per owner and window before they meet,
so no pairs of readings are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.operators.dedup import distinct_rows
from sensorlake.plans.jobs import zone_frames

WINDOW_MS = 10_000
AXES = ("x", "y", "z")


def split_of(email: Column) -> Column:
    """``test`` for about one email in five and ``train`` for the rest, always the same for an email."""
    return F.when(F.substring(F.md5(email), 1, 2) < "33", "test").otherwise("train")


def window_features(customers: DataFrame, readings: DataFrame, steps: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Motion statistics and mean distance of each curated customer's windows with readings of both sensors.

    Readings without a time are left out and equal ones count once.  Nulls
    among the values don't enter the statistics, which are null without any.
    """

    def start(time: str) -> Column:
        return (F.floor(F.col(time) / window_ms) * window_ms).alias("window_start")

    phones = distinct_rows(readings.select("user", "timestamp", *AXES).dropna(subset=["user", "timestamp"]))
    phones = phones.groupBy(F.col("user").alias("email"), start("timestamp")).agg(
        F.count(F.lit(1)).alias("phone_readings"),
        *(F.avg(a).alias(f"{a}_mean") for a in AXES),
        *(F.stddev_pop(a).alias(f"{a}_std") for a in AXES),
    )
    devices = distinct_rows(steps.select("serialnumber", "sensorreadingtime", "distancefromobject").dropna(subset=["serialnumber", "sensorreadingtime"]))
    devices = devices.groupBy("serialnumber", start("sensorreadingtime")).agg(
        F.count(F.lit(1)).alias("device_readings"), F.avg("distancefromobject").alias("distance_mean")
    )
    owners = customers.select("email", norm("serialnumber").alias("serialnumber")).dropna()
    return devices.join(owners, "serialnumber").join(phones, ["email", "window_start"]).select(
        "email",
        "serialnumber",
        "window_start",
        "phone_readings",
        "device_readings",
        *(f"{a}_mean" for a in AXES),
        *(f"{a}_std" for a in AXES),
        "distance_mean",
        split_of(F.col("email")).alias("split"),
    )


def motion_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every ten seconds in which a curated customer's phone and device both sent readings."""
    zones = zone_frames(spark, tables_dir)
    return window_features(zones["customer_curated"], zones["accelerometer_trusted"], zones["step_trainer_trusted"])
