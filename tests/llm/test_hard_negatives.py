"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from sensorlake.llm.hard_negatives import mine_hard_negatives, spanning_tree


def expected(rows, anchors, positives=5, negatives=10):
    good = lambda r: None not in r and r[1] and all(x is not None and math.isfinite(x) for x in r[1])
    rows = {(k, tuple(v), l) for k, v, l in filter(good, rows)}
    out = set()
    for key, vector, label in {r for r in rows if r[0] in anchors}:
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, l) for k, v, l in rows if k != key and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out |= {(key, positive, i + 1, k, -score, -s) for i, (s, k, _) in enumerate(fitting[:negatives])}
    return out


def check(spark, rows, anchors, **sizes):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = mine_hard_negatives(vectors, vectors.where(vectors.vec_id.isin(sorted(anchors))), **sizes)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == expected(rows, anchors) and len(got) == len(set(got))


def test_equals_brute_force(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(5, 6)) * 40
    rows = [(i, np.floor(centres[i % 5] + pick.normal(size=6) * 30).tolist(), int(pick.integers(4))) for i in range(700)]
    rows += [(800 + i, rows[i % 7][1], i % 3) for i in range(40)]  # copies of a few vectors, with ties
    rows += [(900, [0.0] * 6, 1), (901, [1.0, 2.0], 1), (902, [1.0, 3.0], 1), (903, [1.0, 1.0], 2), (904, [5e3] * 6, 9)]
    rows += [(905, None, 1), (906, [], 1), (907, [1.0, None], 1), (908, [math.nan] * 6, 1), (909, [math.inf] * 6, 1), (910, [1.0] * 6, None)]
    rows += [(None, [9.0] * 6, 1), rows[3], rows[10]]
    anchors = {0, 3, 10, 77, 100, 200, 300, 801, 805, 900, 901, 904, 907, 910}
    check(spark, rows, anchors)
    check(spark, rows, anchors, anchor_block=4, bucket_rows=50)


def test_empty_tables_and_other_columns(spark):
    rows = spark.createDataFrame([(1, [1.0], 1), (2, [2.0], 1), (3, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    rows = rows.selectExpr("*", "0 as place", "1 as score", "'x' as rank")
    assert [tuple(r) for r in mine_hard_negatives(rows, rows.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 2.0, 1.0)]
    assert mine_hard_negatives(rows, rows.limit(0)).count() == 0
    assert mine_hard_negatives(rows.limit(0), rows).count() == 0


def test_tree_joins_all_vectors_by_short_edges():
    vectors = np.array([[0.0], [10.0], [1.0], [9.0], [9.0]])
    order, parent, edge = spanning_tree(vectors)
    assert sorted(order) == list(range(5)) and edge.sum() == 10
    assert all(list(order).index(parent[i]) < list(order).index(i) for i in range(1, 5))
