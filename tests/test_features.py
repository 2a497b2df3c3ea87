"""Window features against reference SQL, and the split of customers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.plans.features import motion_window_features, split_of, window_features
from sensorlake.plans.reference_sql import reference_sql
from sensorlake.schemas import ACCELEROMETER_SCHEMA, STEP_TRAINER_SCHEMA
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(motion_window_features(spark, tables), tables, reference_sql("motion_window_features"))


def test_a_fifth_of_the_customers_is_for_testing(spark):
    emails = spark.range(20_000).select(F.format_string("user%d@x", "id").alias("email"))
    share = emails.agg(F.avg((split_of(F.col("email")) == "test").cast("int"))).first()[0]
    assert 0.18 < share < 0.22


def test_nulls_repeats_and_times_before_1970(spark):
    customers = spark.createDataFrame([("a@x", " S1 "), ("b@x", None)], "email string, serialnumber string")
    readings = [("a@x", -1, 1.0, None, 2.0), ("a@x", -1, 1.0, None, 2.0), ("a@x", -10_000, 3.0, None, 2.0), ("a@x", 0, 9.0, 9.0, 9.0), ("a@x", None, 5.0, 5.0, 5.0)]
    steps = [(-5, "s1", None), (-5, "s1", None), (None, "s1", 4.0), (-5, "s2", 4.0)]
    found = window_features(customers, spark.createDataFrame(readings, ACCELEROMETER_SCHEMA), spark.createDataFrame(steps, STEP_TRAINER_SCHEMA))
    (row,) = found.drop("split").collect()
    assert tuple(row) == ("a@x", "s1", -10_000, 2, 1, 2.0, None, 2.0, 1.0, None, 0.0, None)
