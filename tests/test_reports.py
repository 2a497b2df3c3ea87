"""Analysis reports: exact ones against reference SQL, approximate ones against brute force."""

from __future__ import annotations

import math
import re

import pytest

from sensorlake.plans import reports
from sensorlake.schemas import TABLE_SCHEMAS
from tests.compare import duck

EXACT = [
    "top_reading_users",
    "distinct_reading_users",
    "reading_user_count",
    "accelerometer_distinct_rows",
    "duplicate_reading_report",
    "customer_latest_version",
    "customer_latest_by_email",
    "serial_case_variants",
    "email_normalization_collisions",
    "newer_row_without_consent",
    "customers_without_readings",
    "readings_before_consent",
    "second_device_losses",
    "accelerometer_rejected",
    "step_trainer_rejected",
    "consent_funnel",
    "curated_customer_coverage",
    "null_key_audit",
    "time_join_fanout",
    "same_owner_sensor_pairs",
    "cross_owner_pair_share",
]


def test_rejected_plus_kept_is_landing(spark, mid_dir):
    from sensorlake.plans.jobs import zone_frames

    t = zone_frames(spark, mid_dir)
    kept = t["accelerometer_trusted"].count()
    rejected = reports.accelerometer_rejected(spark, mid_dir).count()
    assert kept + rejected == t["accelerometer_landing"].count()


def test_approx_distinct_within_two_percent(spark, mid_dir):
    row = reports.approx_distinct_reading_users(spark, mid_dir).first()
    exact = duck(
        mid_dir,
        """SELECT COUNT(DISTINCT lower(trim("user", ' '))) AS u, COUNT("user") AS n FROM accelerometer_landing""",
    ).iloc[0]
    assert abs(row.estimated_users - exact.u) <= 0.02 * exact.u
    assert row.exact_rows == exact.n


def test_heavy_hitters_bounds(spark, mid_dir):
    got = {r.user: r.estimated_readings for r in reports.approx_heavy_reading_users(spark, mid_dir).collect()}
    counts = duck(
        mid_dir,
        """SELECT lower(trim("user", ' ')) AS u, COUNT(*) AS c FROM accelerometer_landing
           WHERE "user" IS NOT NULL GROUP BY 1""",
    )
    n = counts.c.sum()
    exact = dict(zip(counts.u, counts.c))
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - exact[u]) <= 0.001 * n


def test_quantiles_rank_error(spark, mid_dir):
    from sensorlake.plans.jobs import zone_frames

    values = sorted(
        r[0]
        for r in zone_frames(spark, mid_dir)["step_trainer_trusted"].select("distancefromobject").collect()
        if r[0] is not None
    )
    n = len(values)
    for row in reports.distance_quantiles_approx(spark, mid_dir).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, row
        target = row.p * n
        assert min(abs(r - target) for r in ranks) <= 0.005 * n + 1


def test_sample_is_repeatable_sub_bag(spark, mid_dir):
    from collections import Counter

    from sensorlake.plans.jobs import zone_frames

    population = Counter(map(tuple, zone_frames(spark, mid_dir)["accelerometer_trusted"].collect()))
    a = Counter(map(tuple, reports.trusted_reading_sample(spark, mid_dir).collect()))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    b = Counter(map(tuple, reports.trusted_reading_sample(spark, mid_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert a == b
    assert all(population[r] >= k for r, k in a.items())
    n = sum(population.values())
    assert abs(sum(a.values()) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_coverage_takes_more_tasks_for_more_rows(spark, tmp_path, monkeypatch, shuffled_joins):
    # made-up customers who registered one device in two spellings; repeated readings, and some without a time
    tables = {
        "customer_landing": [(None, e, None, None, s, 1, 1, 1, None) for e, s in (("a@x.test", "S1"), ("B@x.test", "s1 "))],
        "accelerometer_landing": [
            (user, time, 0.0, 0.0, 0.0)
            for user, time in (("a@x.test", 1), ("A@x.test", 1), ("a@x.test", None), ("b@x.test", 1), ("b@x.test", 5), ("c@x.test", 1))
        ],
        "step_trainer_landing": [(t, s, 1.0) for t, s in ((1, "s1"), (1, "s1"), (1, "S1"), (5, "S1"), (None, "s1"), (1, "s2"))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 1, raising=False)
    found = reports.curated_customer_coverage(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("a@x.test", "s1", 3, 5, 6, 6), ("b@x.test", "s1", 2, 5, 4, 4)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "12" in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan), plan
