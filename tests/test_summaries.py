"""Quantiles from stored hourly summaries against the exact ranks of all readings."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from sensorlake.plans import summaries as S
from sensorlake.plans.jobs import zone_frames
from sensorlake.session import scratch_dir


def check(found, readings):
    periods = defaultdict(list)
    for t, distance in readings:
        day = datetime.fromtimestamp(t // 1000, timezone.utc).date()
        for period, start in (("day", day), ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))):
            periods[period, start].append(distance)
    values = {(r.period, r.period_start, r.p): (r.readings, r.value) for r in found}
    assert len(values) == len(found) == len(periods) * len(S.QUANTILES)
    for (period, start), own in periods.items():
        own.sort()
        n, last = len(own), own[0]
        for p in S.QUANTILES:
            counted, value = values[period, start, p]
            assert counted == n and value in own and value >= last
            assert bisect_left(own, value) <= (p + 0.01) * n + 1 and bisect_right(own, value) >= (p - 0.01) * n - 1
            last = value


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ranks_within_one_per_cent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    steps = zone_frames(spark, tables)["step_trainer_trusted"].select("sensorreadingtime", "distancefromobject").dropna()
    check(S.distance_quantiles_by_period(spark, tables).collect(), [tuple(r) for r in steps.collect()])


def test_later_readings_merge_into_their_hours(spark):
    store = S.summary_store(spark, scratch_dir(spark, "test"))
    rows = [(i * 977_777 % 10**10, float(i * i % 1009)) for i in range(9000)]
    make = lambda part: spark.createDataFrame(part, "sensorreadingtime long, distancefromobject double")
    for i in range(3):
        assert S.add_readings(store, make(rows[i::3] + [(None, 1.0), (5, None), (5, float("nan"))]), f"batch {i}")
    assert not S.add_readings(store, make(rows[:10]), "batch 1")
    stored = store.read(S.SUMMARIES)
    assert stored.count() == stored.select("hour").distinct().count() == len({t // S.HOUR_MS for t, _ in rows})
    check(S.quantiles_by_period(stored).collect(), rows)
