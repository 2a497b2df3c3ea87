"""Stored zones and streams after a stop part-way, with two writers, and without any consent."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from sensorlake.plans.lake import Lake
from sensorlake.schemas import ZONE_TABLES
from sensorlake.session import scratch_dir
from sensorlake.sources.tables import read_table
from sensorlake.sources.zones import ZoneStore

SCHEMA = "email string, n int"


def unfinished_marker(folder: str, number: int) -> None:
    """An empty marker, as a writer leaves that stops between creating and filling it."""
    with open(f"{folder.removeprefix('file:')}/{number:020d}", "x"):
        pass


def store_with(spark, rows):
    from pyspark.sql.types import StructType

    store = ZoneStore(spark, scratch_dir(spark, "commits"), schemas={"z": StructType.fromDDL(SCHEMA)})
    store.write("z", spark.createDataFrame(rows, SCHEMA))
    return store


def test_an_unfinished_marker_hides_nothing_and_blocks_nothing(spark):
    store = store_with(spark, [("a", 1)])
    unfinished_marker(f"{store.root}/z/_commits", 2)
    assert [tuple(r) for r in store.read("z").collect()] == [("a", 1)]
    store.update("z", spark.createDataFrame([("b", 2)], SCHEMA), [])
    assert sorted(r.email for r in store.read("z").collect()) == ["a", "b"]
    assert len(store.commits("z")) == 2


def test_of_two_writers_one_fails_and_no_row_is_lost(spark):
    store = store_with(spark, [("a", 1)])
    other = ZoneStore(spark, store.root, schemas=store._schemas)
    planned = other.next_number("z")
    store.update("z", spark.createDataFrame([("b", 2)], SCHEMA), [])
    with pytest.raises((Py4JJavaError, PySparkException)):
        other._commit("z", "v-other", {}, planned)
    assert sorted(r.email for r in store.read("z").collect()) == ["a", "b"]


def test_without_consent_all_zones_are_empty(spark, small_dir):
    landing = {n: read_table(spark, small_dir, n) for n in ("customer_landing", "accelerometer_landing", "step_trainer_landing")}
    landing["customer_landing"] = landing["customer_landing"].selectExpr("* except (sharewithresearchasofdate)", "0L as sharewithresearchasofdate")
    lake = Lake(ZoneStore(spark, scratch_dir(spark, "no-consent")), landing)
    for name in ZONE_TABLES:
        lake.run_job(name, "run")
        assert lake.store.read(name).count() == 0
    counts = {r.stage: r.row_count for r in lake.audit_counts().collect()}
    assert 0 in counts.values() and max(counts.values()) > 0  # what was read, and that none of it was kept


def test_zones_are_compressed_json_and_compaction_keeps_their_rows(spark):
    from pyspark.sql.types import StructType

    store = ZoneStore(spark, scratch_dir(spark, "compressed"), schemas={"z": StructType.fromDDL(SCHEMA)})
    rows = spark.createDataFrame([("k", i) for i in range(40)] * 2, SCHEMA)
    store.write("z", rows.repartition(4))
    store.update("z", rows.limit(3).coalesce(1), [])
    before, files = sorted(store.read("z").collect()), store.files("z")[0]
    store.compact("z")
    assert sorted(store.read("z").collect()) == before and store.files("z")[0] == 1 < files
    assert all(f.endswith(".json.gz") for f in store.read("z").inputFiles())
