"""Customer periods, readings under consent, version retention and the public release."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest

from sensorlake.plans import histories, release, retention
from sensorlake.plans.jobs import zone_frames
from sensorlake.plans.reference_sql import reference_sql
from sensorlake.schemas import TABLE_SCHEMAS
from sensorlake.session import scratch_dir
from sensorlake.sources.zones import ZoneStore
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [histories.customer_history, histories.readings_under_consent, retention.lake_retention])
def test_matches_reference(spark, data_root, folder, job):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), tables, reference_sql(job.__name__))


def customer(serial, updated, name, research=None):
    """A customer record made up for the test."""
    return (name, "A@x ", None, None, serial, None, updated, research, None)


def test_late_versions_split_periods_and_repeats_change_nothing(spark):
    schema = TABLE_SCHEMAS["customer_landing"]
    store = histories.history_store(spark, scratch_dir(spark, "test"))
    first = spark.createDataFrame([customer("S1", 10, "Ann"), customer(" s1", 30, "Ann"), customer(None, 5, "no device")], schema)
    assert histories.add_delivery(store, first)
    periods = lambda: sorted((r.valid_from, r.valid_to, r.customername) for r in histories.record_periods(store.read(histories.VERSIONS)).collect())
    assert periods() == [(10, None, "Ann")]
    late = spark.createDataFrame([customer("s1 ", 20, "Eve")], schema)
    assert histories.add_delivery(store, late)
    assert periods() == [(10, 20, "Ann"), (20, 30, "Eve"), (30, None, "Ann")]
    assert not histories.add_delivery(store, late) and not histories.add_delivery(store, first)
    assert len(store.commits(histories.VERSIONS)) == 2


def test_consent_counts_from_its_own_time_until_the_next_record(spark):
    rows = [customer("1", 10, "Ann", 15), customer("2", 20, "Ann", -1), customer("1", 30, "Ann", 40), customer("1", 35, "Ann", None)]
    found = histories.consent_periods(spark.createDataFrame(rows, TABLE_SCHEMAS["customer_landing"])).collect()
    assert [tuple(r) for r in found] == [("a@x", 15, 20)]


def test_retention_of_a_stored_lake(spark):
    store = ZoneStore(spark, scratch_dir(spark, "test"), schemas={"a": "n long", "b": "n long"})
    rows = spark.range(3).withColumnRenamed("id", "n")
    commits = [store.write("a", rows) for _ in range(3)]
    store.write("b", rows, {"inputs": {"a": commits[1].seq}})
    versions = retention.stored_versions(store, ["a", "b"])
    reads = spark.createDataFrame([], "version_id long, ended_at long")
    (found,) = retention.removable_versions(versions, reads).collect()
    assert (found.zone, found.removable_files) == ("a", [f"{store.zone_dir('a')}/{commits[0].version}"])


def test_public_release(spark, small_dir):
    secret = b"made up for this test"
    name = lambda kind, value: hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()
    frames = zone_frames(spark, small_dir)
    customers = [(r.email, (r.serialnumber or "").strip(" ").lower(), (r.sharewithpublicasofdate or 0) > 0) for r in frames["customer_curated"].collect()]
    emails = {e for e, _, shares in customers if shares}
    private = {s for _, s, shares in customers if not shares}
    expected = Counter(
        (r.sensorreadingtime, name("device", r.serialnumber), r.distancefromobject, name("owner", r.join_email), r.timestamp, r.accel_x, r.accel_y, r.accel_z)
        for r in frames["machine_learning_curated"].collect()
        if r.join_email in emails and r.serialnumber not in private
    )
    assert expected
    assert Counter(map(tuple, release.public_training_release(spark, small_dir, secret).collect())) == expected


def test_plans_do_not_show_the_secret(spark, small_dir):
    secret = b"made up for this test"
    pairs = release.public_pairs(zone_frames(spark, small_dir), secret)
    assert pairs.limit(1).count() == 1
    plan = pairs._jdf.queryExecution().toString().lower()
    assert "inner_key" in plan
    for pad in (0, 0x36, 0x5C):
        assert bytes(b ^ pad for b in secret).hex() not in plan
