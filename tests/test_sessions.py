"""Reading sessions: bucketed stitching equals one sorted pass per owner."""

from __future__ import annotations

import random

from sensorlake.plans import sessions
from sensorlake.schemas import ACCELEROMETER_SCHEMA


def brute_force(rows, gap):
    out = {}
    by_user = {}
    for user, ts in rows:
        if user is not None and ts is not None:
            by_user.setdefault(user, []).append(ts)
    for user, times in by_user.items():
        times.sort()
        n = 0
        prev = None
        for t in times:
            if prev is None or t - prev > gap:
                n += 1
            prev = t
            out.setdefault((user, n), []).append(t)
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}


def test_sessions_cross_buckets(spark):
    rng = random.Random(11)
    rows = []
    # made-up readings: a busy owner with sessions spanning many small buckets, a quiet one, odd rows
    t = 0
    for _ in range(400):
        t += rng.choice([10, 50, 90, 500, 2000])
        rows.append(("busy@x.test", t))
        if rng.random() < 0.05:
            rows.append(("busy@x.test", t))  # exact repeat of a reading
    rows += [("quiet@x.test", 5), ("quiet@x.test", 5000), (None, 7), ("quiet@x.test", None)]
    df = spark.createDataFrame([(u, ts, 0.0, 0.0, 0.0) for u, ts in rows], ACCELEROMETER_SCHEMA)
    got = {
        (r.user, r.session_no): (r.session_start, r.session_end, r.readings)
        for r in sessions.reading_sessions_of(df, gap_ms=100, bucket_ms=700).collect()
    }
    assert got == brute_force(rows, 100)


def test_sessions_before_and_after_the_epoch(spark):
    # made-up readings exactly one gap apart, one more than a gap apart, and repeated, on both sides of time 0
    times = [-1000, -900, -799, -799, -700, -1, 0, 1, 99, 100, 199, 300, 400, 501]
    rows = [("edge@x.test", t) for t in times]
    df = spark.createDataFrame([(u, t, 0.0, 0.0, 0.0) for u, t in rows], ACCELEROMETER_SCHEMA)
    for gap in (0, 1, 100):
        got = {
            (r.user, r.session_no): (r.session_start, r.session_end, r.readings)
            for r in sessions.reading_sessions_of(df, gap_ms=gap, bucket_ms=250).collect()
        }
        assert got == brute_force(rows, gap)


def test_readings_are_summed_up_before_they_are_shuffled(spark, small_dir, shuffled_joins):
    plan = sessions.reading_sessions(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "timestamp:bigint" in line]
    assert scans
    for scan in scans:
        shuffle = max(i for i in range(scan) if "Exchange" in plan[i])
        assert any("HashAggregate" in line for line in plan[shuffle:scan]), "\n".join(plan)
