"""The five zone jobs and the lake runs against their reference SQL."""

from __future__ import annotations

import pytest

from sensorlake.plans import jobs
from sensorlake.plans.lake import Lake
from sensorlake.session import scratch_dir
from sensorlake.sources.catalog import register_lake
from sensorlake.sources.tables import read_landing
from sensorlake.sources.zones import ZoneStore

ZONE_QUERIES = [
    "consenting_customers",
    "customer_trusted",
    "accelerometer_trusted",
    "customer_curated",
    "step_trainer_trusted",
    "machine_learning_curated",
]


def test_landing_preview_shape(spark, small_dir):
    rows = jobs.landing_preview(spark, small_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r.preview_rank)
    assert sorted(by_table) == ["accelerometer_landing", "customer_landing", "step_trainer_landing"]
    assert all(sorted(v) == [1, 2, 3, 4, 5] for v in by_table.values())


def test_observed_counts_agree_with_exact_audit(spark, small_dir):
    from sensorlake.plans.lake import Lake
    from sensorlake.session import scratch_dir
    from sensorlake.sources.tables import read_landing
    from sensorlake.sources.zones import ZoneStore

    lake = Lake(ZoneStore(spark, scratch_dir(spark, "test-audit")), read_landing(spark, small_dir))
    lake.run(zones=("customer_trusted", "accelerometer_trusted"))
    exact = {(r.job, r.stage): r.row_count for r in lake.audit_counts().collect()}
    for job in ("customer_trusted", "accelerometer_trusted"):
        observed = lake.store.current(job).info["counts"]
        for stage, n in observed.items():
            assert exact[(job, stage)] == n, (job, stage)


def test_failed_write_keeps_previous_zone(spark, small_dir):
    from pyspark.sql import functions as F

    from sensorlake.session import scratch_dir
    from sensorlake.sources.zones import ZoneStore

    store = ZoneStore(spark, scratch_dir(spark, "test-failed-write"))
    first = spark.range(5).select(F.col("id").cast("string").alias("user"))
    store.write("accelerometer_trusted", first.selectExpr("user", "1L AS timestamp", "0.0 AS x", "0.0 AS y", "0.0 AS z"))
    # a write that fails inside its tasks: the division by zero raises under ANSI mode
    broken = spark.range(5).selectExpr("CAST(id AS STRING) AS user", "CAST(1 / (id - id) AS BIGINT) AS timestamp",
                                       "0.0 AS x", "0.0 AS y", "0.0 AS z")
    try:
        store.write("accelerometer_trusted", broken)
    except Exception:
        pass
    assert store.read("accelerometer_trusted").count() == 5
    assert len(store.commits("accelerometer_trusted")) == 1


def test_each_lake_has_its_own_catalog_tables(spark, small_dir, mid_dir):
    names = {}
    for folder in (small_dir, mid_dir):
        store = ZoneStore(spark, scratch_dir(spark, "test-lake"))
        Lake(store, read_landing(spark, folder)).run()
        names[folder] = register_lake(spark, store, jobs.landing_locations(folder))
    for folder, tables in names.items():
        assert spark.table(tables["customer_landing"]).count() == read_landing(spark, folder)["customer_landing"].count()
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {tables['customer_curated']}").collect()}
        assert props["sensorlake.zone"] == "customer_curated"
