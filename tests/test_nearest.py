"""Nearest phone readings against reference SQL and brute force."""

from __future__ import annotations

import random

import pytest

from sensorlake.plans.nearest import nearest_phone_reading, nearest_readings
from sensorlake.plans.reference_sql import reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(nearest_phone_reading(spark, tables), tables, reference_sql("nearest_phone_reading"))


def test_ties_gaps_and_a_busy_owner(spark):
    pick = random.Random(6)
    axis = lambda: pick.choice([None, -1.0, 0.5, 2.0])
    readings = [("busy", pick.randrange(-3000, 3000), axis(), axis(), axis()) for _ in range(3000)]
    readings += [("rare", t, axis(), axis(), axis()) for t in (-90_000, -90_000, 0, 10, 10, 80_000, None)]
    readings += [("late", 10**9, 1.0, 1.0, 1.0), (None, 5, 1.0, 1.0, 1.0)]
    times = [(o, pick.randrange(-100_000, 100_000)) for o in ("busy", "rare", "late", "none") for _ in range(200)]
    times += [("rare", 5), ("rare", -45_000), ("rare", 40_005), ("rare", None), (None, 5)]
    found = nearest_readings(
        spark.createDataFrame(times, "email string, t long"),
        spark.createDataFrame(readings, "user string, timestamp long, x double, y double, z double"),
        period_ms=1000,
    )
    last = lambda v: (v is None, v or 0)
    expected = {}
    for owner, t in times:
        own = [r[1:] for r in readings if r[0] == owner and r[1] is not None]
        if owner and t is not None and own:
            expected[owner, t] = min(own, key=lambda r: (abs(r[0] - t), r[0], *map(last, r[1:])))
    assert {(r.email, r.t): tuple(r.phone) for r in found.collect()} == expected


def test_no_window_reads_on_to_its_end_for_every_row(spark):
    times = spark.createDataFrame([("a", 1)], "email string, t long")
    readings = spark.createDataFrame([("a", 2, 1.0, 1.0, 1.0)], "user string, timestamp long, x double, y double, z double")
    plan = nearest_readings(times, readings)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan
    assert "unboundedfollowing" not in plan
