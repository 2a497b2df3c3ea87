"""Column names as raw files spell them, and rows that differ in little."""

from __future__ import annotations

import pytest

from sensorlake.operators.dedup import distinct_rows
from sensorlake.operators.projections import fold_column_names, prefix_columns
from sensorlake.plans import zones as Z
from sensorlake.schemas import TABLE_SCHEMAS


def test_mixed_case_and_padded_names_fold(spark):
    steps = spark.createDataFrame([(5, " S1 ", 2.5), (6, "s2", 1.0)], "` sensorReadingTime` long, `SERIALNUMBER` string, `distanceFromObject ` double")
    assert fold_column_names(steps).columns == ["sensorreadingtime", "serialnumber", "distancefromobject"]
    # a customer record made up for the test
    curated = spark.createDataFrame([("Ann", "a@x", None, None, "S1", 1, 1, 1, None)], TABLE_SCHEMAS["customer_landing"])
    assert [tuple(r) for r in Z.step_trainer_trusted(steps, curated).collect()] == [(5, "s1", 2.5)]


def test_colliding_names_are_refused(spark):
    both = spark.createDataFrame([("a", "b")], "email string, ` Email` string")
    with pytest.raises(ValueError, match="both fold to 'email'"):
        fold_column_names(both)


def test_prefixed_columns(spark):
    rows = spark.createDataFrame([(1, 2, 3)], "x int, time int, z int")
    assert prefix_columns(rows, "accel_", keep=("time",)).columns == ["accel_x", "time", "accel_z"]


def test_only_identical_numbers_make_identical_rows(spark):
    rows = [("a", 0.0), ("a", -0.0), ("a", 0.0), ("a", -0.0), ("a", None), ("a", None), ("a", -1.0), ("a", float("nan")), ("a", float("nan"))]
    found = distinct_rows(spark.createDataFrame(rows, "user string, x double"))
    assert found.columns == ["user", "x"]
    assert sorted(str(r.x) for r in found.collect()) == ["-0.0", "-1.0", "0.0", "None", "nan"]
