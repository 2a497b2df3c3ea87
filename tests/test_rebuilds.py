"""Rebuild plans against reference SQL, of chains and circles, and of a stored lake."""

from __future__ import annotations

import pytest

from sensorlake.plans.rebuilds import rebuild_plan, zone_rebuild_plan
from sensorlake.plans.reference_sql import reference_sql
from sensorlake.plans.retention import stored_versions
from sensorlake.session import scratch_dir
from sensorlake.sources.zones import ZoneStore
from tests.compare import assert_same

COLUMNS = "version_id long, zone string, built_from array<long>"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(zone_rebuild_plan(spark, tables), tables, reference_sql("zone_rebuild_plan"))


def plan_of(versions) -> dict:
    return {r.zone: (r.version_id, r.outdated_inputs, r.rebuild_first) for r in rebuild_plan(versions).collect()}


def test_chains_circles_and_unknown_ids(spark):
    chain = [(i, f"z{i:02}", [i - 1] if i else None) for i in range(20)] + [(100, "z00", [])]
    found = plan_of(spark.createDataFrame(chain, COLUMNS))
    assert found == {f"z{i:02}": (i, ["z00"] if i == 1 else [], [f"z{n:02}" for n in range(1, i)]) for i in range(1, 20)}
    circle = [(1, "a", [2]), (2, "b", [1]), (3, "b", [1, None, 77]), (4, "alone", [4])]
    assert plan_of(spark.createDataFrame(circle, COLUMNS)) == {"a": (1, ["b"], ["b"]), "b": (3, [], ["a"])}
    assert plan_of(spark.createDataFrame([], COLUMNS)) == {}


def test_plan_of_a_stored_lake_is_empty_once_carried_out(spark):
    store = ZoneStore(spark, scratch_dir(spark, "test"), schemas=dict.fromkeys("abc", "n long"))
    rows = spark.range(2).withColumnRenamed("id", "n")
    sources = {"a": [], "b": ["a"], "c": ["b"]}

    def build(zone):
        store.write(zone, rows, {"inputs": {source: store.current(source).seq for source in sources[zone]}})

    for zone in "abca":
        build(zone)
    plan = lambda: {r.zone: (r.outdated_inputs, r.rebuild_first) for r in rebuild_plan(stored_versions(store, list("abc"))).collect()}
    assert plan() == {"b": (["a"], []), "c": ([], ["b"])}
    build("b")
    assert plan() == {"c": (["b"], [])}
    build("c")
    assert plan() == {}
