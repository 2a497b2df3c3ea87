"""How far a customer's device clock is from the phone's.

The training table pairs readings of one millisecond, so a clock that is off
costs a customer's pairs.  The offset that makes most device times meet a phone
time is taken for the difference, unless the clocks as they are do nearly as
well.

Device times that meet a phone time anyway are counted first.  Where these are
enough, no other offset can matter, and only the remaining customers' times are
compared within the range of offsets, a minute or so at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.operators.joins import semi_join
from sensorlake.plans.jobs import zone_frames

AGREES_PERCENT = 90  # of the best offset's matches, at which the clocks count as equal


def clock_offsets(device_times: DataFrame, phone_times: DataFrame, furthest_ms: int = 60_000) -> DataFrame:
    """``email``, ``offset_ms``, ``matched``, ``matched_unshifted`` and ``device_times``, for owners with any match.

    Both tables hold ``email`` and ``t``; nulls and repeated rows don't count.
    ``matched`` is the number of device times ``t`` with a phone time ``t +
    offset_ms``.  Of equally good offsets the one closest to 0 counts, then the
    negative one.
    """
    devices = device_times.select("email", "t").dropna().distinct()
    phones = phone_times.select("email", "t").dropna().distinct()
    sizes = devices.groupBy("email").agg(F.count(F.lit(1)).alias("device_times"))
    unshifted = devices.join(phones, ["email", "t"]).groupBy("email").agg(F.count(F.lit(1)).alias("matched_unshifted"))
    owners = sizes.join(unshifted, "email", "left").fillna(0, "matched_unshifted")

    doubtful = owners.where(100 * F.col("matched_unshifted") < AGREES_PERCENT * F.col("device_times")).select("email")
    period = F.floor(F.col("t") / furthest_ms)
    asked = semi_join(devices, devices["email"], doubtful).select(
        "email", F.col("t").alias("device"), F.explode(F.array(period - 1, period, period + 1)).alias("period")
    )
    offset = F.col("t") - F.col("device")
    met = asked.join(phones.withColumn("period", period), ["email", "period"]).where(F.abs(offset) <= furthest_ms)
    matches = met.groupBy("email", offset.alias("offset")).agg(F.count(F.lit(1)).alias("n"))
    best = matches.groupBy("email").agg(F.min(F.struct((-F.col("n")).alias("less"), F.abs("offset").alias("far"), "offset")).alias("best"))

    shifted = 100 * F.col("matched_unshifted") < AGREES_PERCENT * -F.col("best.less")
    found = owners.join(best, "email", "left").select(
        "email",
        F.when(shifted, F.col("best.offset")).otherwise(F.lit(0)).cast("bigint").alias("offset_ms"),
        F.when(shifted, -F.col("best.less")).otherwise(F.col("matched_unshifted")).alias("matched"),
        "matched_unshifted",
        "device_times",
    )
    return found.where("matched > 0")


def sensor_clock_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The difference of the two clocks of each curated customer whose readings ever meet."""
    zones = zone_frames(spark, tables_dir)
    owners = zones["customer_curated"].select("email", norm("serialnumber").alias("serialnumber")).dropna()
    steps = zones["step_trainer_trusted"].join(owners, "serialnumber").select("email", F.col("sensorreadingtime").alias("t"))
    readings = zones["accelerometer_trusted"].select(F.col("user").alias("email"), F.col("timestamp").alias("t"))
    found = clock_offsets(steps, semi_join(readings, readings["email"], owners.select("email")))
    return found.join(owners, "email").select(
        "email", "serialnumber", "offset_ms", "matched", "matched_unshifted", "device_times"
    )
