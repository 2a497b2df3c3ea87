"""The training table for people outside: shared customers only, under pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.plans import zones as Z
from sensorlake.plans.jobs import zone_frames
from sensorlake.session import scratch_dir


def secret_key(spark: SparkSession, secret: bytes) -> tuple[Column, Column]:
    """The inner and outer key of HMAC-SHA256 for ``secret`` (at most 64 bytes).

    They are read from a table of one row, not written into the plan as
    literals: plans are printed and end up in event logs.
    """
    pads = tuple(bytearray(b ^ pad for b in secret.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    row = spark.createDataFrame([pads], "inner_key binary, outer_key binary")
    return row.select("inner_key").scalar(), row.select("outer_key").scalar()


def pseudonym(value: Column, key: tuple[Column, Column]) -> Column:
    """HMAC-SHA256 of a text under a key from ``secret_key``, in hexadecimal."""
    inner, outer = key
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def public_pairs(frames: dict[str, DataFrame], secret: bytes) -> DataFrame:
    """Training pairs whose customers, the reading's and the device's, all agreed to public sharing.

    Customers who don't share leave before the time join.
    """
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")
    customers, steps, readings = (frames[n] for n in ("customer_curated", "step_trainer_trusted", "accelerometer_landing"))
    shares = F.coalesce(F.col("sharewithpublicasofdate") > 0, F.lit(False))
    private = customers.where(~shares).select(norm("serialnumber").alias("private")).where("private is not null").distinct()
    steps = steps.join(private, F.col("serialnumber") == F.col("private"), "left_anti")
    busy = Z.busy_instants(readings, steps)
    pairs = Z.machine_learning_curated(steps, readings, customers.where(shares), hot_times=busy)
    key = secret_key(pairs.sparkSession, secret)
    return pairs.select(
        "sensorreadingtime",
        pseudonym(F.concat(F.lit("device:"), "serialnumber"), key).alias("device_id"),
        "distancefromobject",
        pseudonym(F.concat(F.lit("owner:"), "join_email"), key).alias("owner_id"),
        "timestamp",
        "accel_x",
        "accel_y",
        "accel_z",
    )


def public_training_release(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the public training table to a folder of its own and return it.

    The same ``secret`` gives the same pseudonyms in every run.  Without one, a
    new one is drawn and forgotten, so that releases can't be linked.
    """
    folder = scratch_dir(spark, "public-release")
    public_pairs(zone_frames(spark, tables_dir), secret or secrets.token_bytes(32)).write.parquet(folder)
    return spark.read.parquet(folder)
