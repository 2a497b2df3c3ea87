"""Clock differences against reference SQL, and planted ones."""

from __future__ import annotations

import random

import pytest

from sensorlake.plans.clocks import clock_offsets, sensor_clock_offsets
from sensorlake.plans.reference_sql import reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(sensor_clock_offsets(spark, tables), tables, reference_sql("sensor_clock_offsets"))


def test_planted_offsets(spark):
    pick = random.Random(1)
    times = sorted(pick.sample(range(10**7), 300))
    phones = [(o, t) for o in ("right", "slow", "fast", "far", "nearly") for t in times] + [("tie", -7), ("tie", 7), (None, 1), ("right", None)]
    devices = [("right", t) for t in times] + [("slow", t - 1234) for t in times] + [("fast", t + 60_000) for t in times]
    devices += [("nearly", t + 5 * (i % 20 > 17)) for i, t in enumerate(times)] + [("tie", 0), ("tie", 0), ("far", 10**9), (None, 1)]
    make = lambda rows: spark.createDataFrame(rows, "email string, t long")
    found = {r.email: (r.offset_ms, r.matched, r.device_times) for r in clock_offsets(make(devices), make(phones)).collect()}
    assert found == {
        "right": (0, 300, 300),
        "slow": (1234, 300, 300),
        "fast": (-60_000, 300, 300),
        "nearly": (0, 270, 300),
        "tie": (-7, 1, 1),
    }
