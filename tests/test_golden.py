"""Hand-sized lake: every rule of the zone jobs on rows built here.

The customers, readings and serials below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import Row

from sensorlake.plans import zones as Z
from sensorlake.schemas import ACCELEROMETER_SCHEMA, CUSTOMER_SCHEMA, STEP_TRAINER_SCHEMA


def customers(spark):
    def c(cid, email, serial, last, consent):
        return (cid, email, None, None, serial, None, last, consent, None)

    rows = [
        c("c1", " Ann@Example.com ", "SN-1", 200, 100),  # dirty key, wins both dedups
        c("c2", "ann@example.com", "SN-1", 100, 100),  # older row of the same serial
        c("c3", "bo@example.com", "SN-2", 100, None),  # no consent
        c("c4", "cy@example.com", "SN-3", 100, 0),  # zero consent
        c("c5", "di@example.com", "SN-4", 100, -1),  # negative consent
        c("c6", "ed@example.com", "SN-5", 100, 100),  # consents, has no readings
        c("c7", "ANN@example.com", "SN-6", 150, 100),  # second device of the same email
        c("c8", "flo@example.com", "SN-7", 100, 5000),  # consent later than the readings
        c("c9", "flo@example.com", "SN-7", 300, None),  # newer row without consent
        c("c10", None, "sn-1", 100, 100),  # serial differs by case only
        c("c11", "hal@example.com", None, 200, 100),  # null serial, survives
        c("c12", "ivy@example.com", None, 100, 100),  # null serial, collapses into c11
    ]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def readings(spark):
    rows = [
        ("ANN@example.com", 1000, 1.0, None, None),  # a1
        ("ANN@example.com", 1000, 1.0, None, None),  # a2 exact duplicate, kept
        ("flo@example.com", 1000, 2.0, None, None),  # a3 same instant, another customer
        (" flo@example.com", 2000, 3.0, None, None),  # a4 leading space
        ("bo@example.com", 1000, 4.0, None, None),  # a5 owner did not consent
        (None, 1000, 5.0, None, None),  # a6 null key
        ("ann@example.com\t", 1000, 6.0, None, None),  # a7 a tab is not trimmed
        ("ivy@example.com", 1000, 7.0, None, None),  # a8 owner lost in the null-serial dedup
        ("ann@example.com", None, 8.0, None, None),  # a9 trusted but never paired
    ]
    return spark.createDataFrame(rows, ACCELEROMETER_SCHEMA)


def steps(spark):
    rows = [
        (1000, " sn-1 ", 10.0),  # s1 dirty key
        (2000, "SN-7", 20.0),  # s2 clean match
        (1000, "SN-6", 30.0),  # s3 second device is lost
        (1000, "SN-2", 40.0),  # s4 owner did not consent
        (3000, "SN-1", 50.0),  # s5 trusted but never paired
        (1000, None, 60.0),  # s6 null key
    ]
    return spark.createDataFrame(rows, STEP_TRAINER_SCHEMA)


def test_golden_lake(spark):
    ct = Z.customer_trusted(customers(spark))
    assert sorted(r.customername for r in ct.collect()) == sorted(["c1", "c6", "c7", "c8", "c10", "c11"])

    at = Z.accelerometer_trusted(readings(spark), ct)
    assert sorted(r.x for r in at.collect()) == [1.0, 1.0, 2.0, 3.0, 8.0]
    assert {r.user for r in at.collect()} == {"ann@example.com", "flo@example.com"}

    cc = Z.customer_curated(ct, at)
    got = {r.customername: r.email for r in cc.collect()}
    assert got == {"c1": "ann@example.com", "c8": "flo@example.com"}

    st = Z.step_trainer_trusted(steps(spark), cc)
    assert sorted(r.distancefromobject for r in st.collect()) == [10.0, 20.0, 50.0]
    assert {r.serialnumber for r in st.collect()} == {"sn-1", "sn-7"}

    ml = Z.machine_learning_curated(st, at, cc)
    pairs = sorted((r.distancefromobject, r.accel_x) for r in ml.collect())
    assert pairs == [(10.0, 1.0), (10.0, 1.0), (10.0, 2.0), (20.0, 3.0)]
    assert all(isinstance(r.timestamp, str) and isinstance(r.sensorreadingtime, str) for r in ml.collect())

    same = Z.machine_learning_curated(st, at, cc, same_owner=True)
    assert sorted((r.distancefromobject, r.accel_x) for r in same.collect()) == [(10.0, 1.0), (10.0, 1.0), (20.0, 3.0)]


def test_salted_time_join_equals_plain(spark):
    ct = Z.customer_trusted(customers(spark))
    at = Z.accelerometer_trusted(readings(spark), ct)
    cc = Z.customer_curated(ct, at)
    st = Z.step_trainer_trusted(steps(spark), cc)
    hot = spark.createDataFrame([Row(key=1000, left_parts=3, right_parts=2)], "key bigint, left_parts bigint, right_parts bigint")
    plain = sorted(map(tuple, Z.machine_learning_curated(st, at, cc).collect()))
    salted = sorted(map(tuple, Z.machine_learning_curated(st, at, cc, hot_times=hot).collect()))
    assert plain == salted


def test_hot_keys_find_a_key_with_a_third_of_the_rows(spark):
    from sensorlake.operators.skew import hot_join_keys

    # made-up key columns: key 7 holds a third of each side, the rest are unique
    left = spark.range(30000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id + 100 END AS t")
    right = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id + 100 END AS t")
    hot = hot_join_keys(left, right, pairs_per_task=100000).collect()
    # 10,000 x 1,000 pairs in blocks of at most 100,000, each about as long as wide
    assert [(r.key, r.left_parts, r.right_parts) for r in hot] == [(7, 32, 4)]


def test_busy_instants_are_split_however_large_the_tables_are(spark):
    from sensorlake.operators.joins import salted_equi_join
    from sensorlake.operators.skew import hot_join_keys

    # made-up rows: 3,000 identical rows a side meet at one instant among 3 million others
    left = spark.range(3_000_000).selectExpr("CASE WHEN id < 3000 THEN -1 ELSE id END AS a", "0 AS x")
    right = spark.range(3_000_000).selectExpr("CASE WHEN id < 3000 THEN -1 ELSE id END AS b", "1 AS y")
    hot = hot_join_keys(left.select("a"), right.select("b"), pairs_per_task=1_000_000)
    assert [tuple(r) for r in hot.collect()] == [(-1, 3, 3)]
    busy = salted_equi_join(left.where("a < 0"), "a", right.where("b < 0"), "b", hot)
    assert busy.columns == ["a", "x", "b", "y"] and busy.count() == 9_000_000


def test_busy_instant_is_split_end_to_end(spark):
    # made-up lake: one customer with a device; instant 5000 holds a third of both reading tables
    cust = spark.createDataFrame([("c", "a@x.test", None, None, "SN-9", None, 1, 1, None)], CUSTOMER_SCHEMA)
    readings = [("a@x.test", 5000 if i % 3 == 0 else 10_000 + i, float(i), 0.0, 0.0) for i in range(900)]
    steps_rows = [(5000 if i % 3 == 0 else 10_000 + i, "sn-9", float(i)) for i in range(600)]
    acc = spark.createDataFrame(readings, ACCELEROMETER_SCHEMA)
    st_landing = spark.createDataFrame(steps_rows, STEP_TRAINER_SCHEMA)
    ct = Z.customer_trusted(cust)
    at = Z.accelerometer_trusted(acc, ct)
    cc = Z.customer_curated(ct, at)
    st = Z.step_trainer_trusted(st_landing, cc)
    busy = Z.busy_instants(acc, st_landing, pairs_per_task=10_000)
    assert [(r.key, r.left_parts, r.right_parts) for r in busy.collect()] == [(5000, 3, 2)]  # 300 x 200 pairs there
    salted = Z.machine_learning_curated(st, at, cc, hot_times=busy)
    assert "Generate" in salted._jdf.queryExecution().executedPlan().toString()
    plain = Z.machine_learning_curated(st, at, cc)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    # 300 x 200 pairs at the busy instant, plus one pair at each of the 400
    # other instants the two tables share
    assert salted.count() == 300 * 200 + 400
