"""Key filters share out the rows of a busy key."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import zones


def busy_owner(spark):
    """A made-up customer with 1,000 readings of each kind."""
    times = spark.range(1000).withColumn("value", F.lit(1.0))
    customer = spark.createDataFrame([("a@x.test", "s-1")], "email string, serialnumber string")
    readings = times.select(F.lit("A@x.test").alias("user"), F.col("id").alias("timestamp"), *(F.col("value").alias(a) for a in "xyz"))
    steps = times.select(F.col("id").alias("sensorreadingtime"), F.lit("S-1").alias("serialnumber"), F.col("value").alias("distancefromobject"))
    return customer, readings, steps


@pytest.mark.parametrize("zone", ["accelerometer_trusted", "curated_readings", "step_trainer_trusted"])
def test_readings_of_a_busy_owner_are_dealt_over_tasks(spark, shuffled_joins, zone):
    customer, readings, steps = busy_owner(spark)
    found = getattr(zones, zone)(steps if zone == "step_trainer_trusted" else readings, customer)
    tasks = Counter(r.task for r in found.select(F.spark_partition_id().alias("task")).collect())
    assert sum(tasks.values()) == 1000 and max(tasks.values()) < 700
