"""Physical-plan checks: built-in operators only, no cartesian products, semi joins for key filters."""

from __future__ import annotations

import pytest

from sensorlake.plans import jobs, reports
from sensorlake.plans.jobs import zone_frames


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    ["customer_trusted", "accelerometer_trusted", "customer_curated", "step_trainer_trusted", "machine_learning_curated"],
)
def test_zone_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = physical(zone_frames(spark, small_dir)[name])
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in CROSS_NODES), plan


@pytest.mark.parametrize("name", ["accelerometer_trusted", "customer_curated", "step_trainer_trusted"])
def test_key_filters_are_semi_joins(spark, small_dir, name):
    plan = physical(zone_frames(spark, small_dir)[name])
    assert "LeftSemi" in plan, plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_time_join_size",
        "cross_owner_pair_share",
        "consent_funnel",
        "curated_customer_coverage",
        "null_key_audit",
        "reading_user_count",
    ],
)
def test_reports_have_no_cross_join(spark, small_dir, name):
    plan = physical(getattr(reports, name)(spark, small_dir))
    assert not any(n in plan for n in CROSS_NODES), plan
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    plan = physical(zone_frames(spark, small_dir)["customer_trusted"])
    assert "WindowGroupLimit" in plan, plan


def test_landing_scan_prunes_columns(spark, small_dir):
    df = reports.top_reading_users(spark, small_dir)
    plan = physical(df)
    assert "ReadSchema: struct<user:string>" in plan, plan


def test_zone_query_reads_stored_zone(spark, small_dir):
    plan = physical(jobs.customer_trusted(spark, small_dir))
    assert "FileScan json" in plan or "Scan json" in plan, plan
