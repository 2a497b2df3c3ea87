"""A lake built from raw files in several deliveries, and rebuilds that overlap a refresh; all records are made up."""

from __future__ import annotations

import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sensorlake.plans.deliveries import lasting_store, take_delivery, take_in_files
from sensorlake.plans.lake import Lake
from sensorlake.session import scratch_dir

FILES = {
    "first": {
        "customer": [{"Email": "ann@x", "serialNumber": "S1", "lastUpdateDate": 1, "shareWithResearchAsOfDate": 1}],
        "accelerometer": [{"user": "Ann@x ", "timestamp": 10, "x": 1.0}, {"user": "bob@x", "timestamp": 10, "x": 2.0}],
        "step_trainer": [{"sensorReadingTime": 20, "serialNumber": "s2"}, {"sensorReadingTime": 10, "serialNumber": "s1"}, "broken"],
    },
    "second": {
        "customer": [{"email": "BOB@x", "serialnumber": "s2", "lastupdatedate": 2, "sharewithresearchasofdate": "5"}],
        "accelerometer": [{"user": "ann@x", "timestamp": 20, "x": 3.0}],
    },
    "third": {"step_trainer": [{"sensorReadingTime": 10, "serialNumber": "S2 "}, {"sensorReadingTime": 10, "serialNumber": "S2 "}]},
}


@pytest.fixture
def folder(tmp_path):
    for delivery, entities in FILES.items():
        for entity, rows in entities.items():
            os.makedirs(where := f"{tmp_path}/{entity}/landing/{delivery}")
            with open(f"{where}/batch.json", "w") as out:
                out.writelines((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in rows)
    return str(tmp_path)


def test_zones_follow_late_customers_and_late_readings(spark, folder):
    root = scratch_dir(spark, "lasting")
    for delivery in FILES:
        take_in_files(lasting_store(spark, root), folder, delivery)  # as a run does that stops before the zones
        for _ in range(2):
            take_delivery(lasting_store(spark, root), folder, delivery)
    store = lasting_store(spark, root)
    counts = {}
    for r in store.read("row_counts").collect():
        counts.setdefault(r.delivery, {})[r.table_name] = r.row_count
    zones = ("customer_trusted", "accelerometer_trusted", "customer_curated", "step_trainer_trusted", "machine_learning_curated")
    assert {d: [c[z] for z in zones] for d, c in counts.items()} == {
        "first": [1, 1, 1, 1, 1],
        "second": [2, 3, 2, 2, 3],
        "third": [2, 3, 2, 4, 7],
    }
    assert store.read("row_counts").count() == 15
    assert [tuple(r) for r in store.read("quarantine").collect()] == [("step_trainer/landing/first/batch.json", 3, "step_trainer", "not_json")]


def test_a_rebuild_does_not_undo_a_change_committed_meanwhile(spark, folder):
    store = lasting_store(spark, scratch_dir(spark, "lasting"))
    take_delivery(store, folder, "first")
    with pytest.raises((Py4JJavaError, PySparkException)):
        Lake(store, {}).run_job("customer_trusted", "rebuild", before_commit=lambda _: take_delivery(store, folder, "second"))
    assert store.read("customer_trusted").count() == 2
