"""Invariants of the lake and a property test of the survivor rule."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.plans import zones as Z
from sensorlake.plans.jobs import zone_frames
from sensorlake.plans.reports import time_join_fanout_rows
from sensorlake.schemas import CUSTOMER_SCHEMA


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_repartitioned_input_changes_nothing(spark, mid_dir):
    t = zone_frames(spark, mid_dir)
    shuffled = t["customer_landing"].repartition(7, F.rand(3)).orderBy(F.rand(5))
    assert bag(Z.customer_trusted(shuffled)) == bag(t["customer_trusted"])
    readings = t["accelerometer_landing"].repartition(5)
    assert bag(Z.accelerometer_trusted(readings, t["customer_trusted"])) == bag(t["accelerometer_trusted"])


def test_zone_invariants(spark, mid_dir):
    t = zone_frames(spark, mid_dir)
    ct, cc = t["customer_trusted"], t["customer_curated"]
    assert ct.count() == ct.select("serialnumber").distinct().count()
    assert cc.count() == cc.select("email").distinct().count()
    assert ct.where(~(F.col("sharewithresearchasofdate") > 0)).count() == 0
    owners = ct.select(norm("email").alias("e"))
    orphans = t["accelerometer_trusted"].join(owners, F.col("user") == F.col("e"), "left_anti")
    assert orphans.count() == 0
    pairs = time_join_fanout_rows(t).agg(F.sum("pairs")).first()[0] or 0
    assert t["machine_learning_curated"].count() == pairs


# Made-up customer rows with few distinct values, so ties, nulls and
# duplicate rows are frequent.
SMALL_TEXT = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "", "é", "é"]))
SMALL_TIME = st.one_of(st.none(), st.integers(min_value=-1, max_value=3))
CUSTOMER_ROW = st.tuples(
    SMALL_TEXT, SMALL_TEXT, SMALL_TEXT, st.none(), SMALL_TEXT, SMALL_TIME, SMALL_TIME, SMALL_TIME, SMALL_TIME
)


def _key(row):
    """Python version of the survivor order: lastupdatedate desc, then all columns asc, nulls last."""

    def asc(v):
        return (v is None, "" if v is None else v)

    last = row[6]
    first = (last is None, 0 if last is None else -last)
    return (first, *[asc(v) if not isinstance(v, str) else (v is None, v.encode("utf-8")) for v in row])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(CUSTOMER_ROW, min_size=0, max_size=30))
def test_survivor_rule_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    got = sorted(map(tuple, Z.customer_trusted(df).collect()), key=repr)
    groups = {}
    for r in rows:
        if r[7] is not None and r[7] > 0:
            groups.setdefault(r[4], []).append(r)
    want = sorted((min(g, key=_key) for g in groups.values()), key=repr)
    assert got == want
