"""Linked customer records against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import unicodedata
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from sensorlake.plans.linkage import customer_record_linkage, linked_clusters, matching_people
from sensorlake.schemas import TABLE_SCHEMAS


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def match(a: tuple, b: tuple) -> bool:
    return sum(x != y for x, y in zip(a[1], b[1])) <= 1 and abs(len(a[0]) - len(b[0])) <= 2 and edits(a[0], b[0]) <= 2


def test_no_match_is_missed(spark):
    pick = random.Random(3)
    names = ["".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(350)]
    people = sorted({(name, "55500012" + "".join(pick.choices("01", k=2))) for name in names})
    found = matching_people(spark.createDataFrame(people, "name string, number string")).collect()
    pairs = [tuple(sorted((tuple(r.a), tuple(r.b)))) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a, b in combinations_with_replacement(people, 2) if match(a, b)}


def test_odd_records(spark):
    """Names, numbers and emails are made up for the test."""
    rows = [
        ("Zoé \t Park", "a@x", "+1 (555) 010-2030", None),
        (" zoé park", None, "555-010-2031", "S1"),
        ("Zoe Park", None, "5550102030", None),
        (None, "b@x", "5550102030", None),
        (" \t", "c@x", "5550102030", None),
        ("Zoe Park", "d@x", "0102030", None),
        ("Zoe Park", "e@x", None, None),
        ("Zoe Park", "f@x", "5550102131", None),
    ]
    schema = TABLE_SCHEMAS["customer_landing"]
    full = [(name, email, phone, None, serial, None, None, None, None) for name, email, phone, serial in rows]
    found = linked_clusters(spark.createDataFrame(full, schema)).collect()
    assert sorted(map(tuple, found)) == [("email:a@x", "serial:s1", False), ("email:f@x", "serial:s1", False)]
    assert linked_clusters(spark.createDataFrame([], schema)).count() == 0
