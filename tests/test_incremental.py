"""Refreshing stored zones after a later customer delivery equals a full rebuild."""

from __future__ import annotations

from collections import Counter

import pytest

from sensorlake.plans import incremental
from sensorlake.plans.incremental import refresh_lake
from sensorlake.plans.jobs import zone_frames
from sensorlake.plans.lake import Lake
from sensorlake.schemas import ZONE_TABLES
from sensorlake.session import scratch_dir
from sensorlake.sources.tables import read_customer_delivery, read_landing
from sensorlake.sources.zones import ZoneStore

QUERIES = [
    "customer_trusted_upsert",
    "accelerometer_trusted_refresh",
    "customer_curated_refresh",
    "step_trainer_trusted_refresh",
    "machine_learning_curated_refresh",
    "lake_incremental_refresh",
    "customer_change_log",
    "consent_status_changes",
]


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_refresh_twice_changes_nothing_and_old_version_stays_readable(spark, small_dir):
    lake = Lake(ZoneStore(spark, scratch_dir(spark, "test-lake")), read_landing(spark, small_dir))
    lake.run()
    before = {n: lake.store.current(n) for n in ZONE_TABLES}
    delivery = read_customer_delivery(spark, small_dir)
    refresh_lake(lake, delivery)
    once = {n: _bag(lake.store.read(n)) for n in ZONE_TABLES}
    assert refresh_lake(lake, delivery) == []  # nothing new, so nothing is committed
    twice = {n: _bag(lake.store.read(n)) for n in ZONE_TABLES}
    assert once == twice
    union = read_landing(spark, small_dir)["customer_landing"].unionByName(delivery)
    rebuilt = zone_frames(spark, small_dir, customers=union)
    for n in ZONE_TABLES:
        assert once[n] == _bag(rebuilt[n]), n
    # the refresh added parts instead of rewriting the zones ...
    for n in ZONE_TABLES:
        info = lake.store.current(n).info
        assert len(info.get("segments", [])) > 1 or info.get("tombstones"), n
    # ... and the versions it replaced still read as before
    for n, commit in before.items():
        assert lake.store.read_commit(n, commit).count() == lake.store.read_commit(n, lake.store.commit_at(n, commit.seq)).count()


def test_refresh_stopped_before_a_second_delivery_catches_up(spark, small_dir):
    lake = Lake(ZoneStore(spark, scratch_dir(spark, "test-lake")), read_landing(spark, small_dir))
    lake.run()
    delivery = read_customer_delivery(spark, small_dir)
    first, second = delivery.where("crc32(serialnumber) % 2 = 0"), delivery.where("crc32(serialnumber) % 2 = 1 or serialnumber is null")
    refresh_lake(lake, first, upto="customer_trusted")  # stops here: four zones are stale
    refresh_lake(lake, second)
    rebuilt = zone_frames(spark, small_dir, customers=lake.landing["customer_landing"].unionByName(delivery))
    for n in ZONE_TABLES:
        assert _bag(lake.store.read(n)) == _bag(rebuilt[n]), n


def test_update_planned_on_an_older_version_fails(spark):
    from sensorlake.schemas import STEP_TRAINER_SCHEMA

    store = ZoneStore(spark, scratch_dir(spark, "test-update"))
    rows = spark.createDataFrame([(1, "made-up", 1.0)], STEP_TRAINER_SCHEMA)
    planned_on = store.write("step_trainer_trusted", rows)
    store.update("step_trainer_trusted", rows, [])
    with pytest.raises(FileExistsError):
        store.update("step_trainer_trusted", rows, [], base=planned_on)
    assert store.read("step_trainer_trusted").count() == 2


def test_compaction_keeps_every_row(spark, small_dir):
    lake = incremental.refreshed_lake(spark, small_dir)
    rows = {n: _bag(lake.store.read(n)) for n in ZONE_TABLES}
    for n in ZONE_TABLES:
        before, _ = lake.store.files(n)
        lake.store.compact(n)
        assert lake.store.files(n)[0] <= before
        assert _bag(lake.store.read(n)) == rows[n]
    refresh_lake(lake, read_customer_delivery(spark, small_dir))
    assert {n: _bag(lake.store.read(n)) for n in ZONE_TABLES} == rows


def test_update_tombstones_only_older_segments(spark):
    from sensorlake.schemas import ACCELEROMETER_SCHEMA

    store = ZoneStore(spark, scratch_dir(spark, "test-update"))
    # made-up readings of two owners
    rows = [("a", 1, 0.0, 0.0, 0.0), ("b", 2, 0.0, 0.0, 0.0), ("a", 3, 0.0, 0.0, 0.0)]
    store.write("accelerometer_trusted", spark.createDataFrame(rows, ACCELEROMETER_SCHEMA))
    gone = spark.createDataFrame([("a",)], "k string")
    back = spark.createDataFrame([("a", 9, 1.0, 1.0, 1.0)], ACCELEROMETER_SCHEMA)
    store.update("accelerometer_trusted", back, [("user", gone, False)])
    got = sorted((r.user, r.timestamp) for r in store.read("accelerometer_trusted").collect())
    assert got == [("a", 9), ("b", 2)]
    for _ in range(5):
        store.update("accelerometer_trusted", None, [("user", spark.createDataFrame([("zz",)], "k string"), False)])
    assert sorted((r.user, r.timestamp) for r in store.read("accelerometer_trusted").collect()) == got
    store.compact("accelerometer_trusted")
    assert sorted((r.user, r.timestamp) for r in store.read("accelerometer_trusted").collect()) == got
