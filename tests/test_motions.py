"""Shared movements against reference SQL, and planted copies."""

from __future__ import annotations

import random

import pytest

from sensorlake.plans.motions import shared_motion_accounts, shared_motions
from sensorlake.plans.reference_sql import reference_sql
from sensorlake.schemas import ACCELEROMETER_SCHEMA
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(shared_motion_accounts(spark, tables), tables, reference_sql("shared_motion_accounts"))


def test_planted_copies(spark):
    pick = random.Random(5)
    motion = [tuple(pick.choices((0.0, 1.0, 2.5), k=3)) for _ in range(2_500)]
    rows = [("Ann@x", 100 * i, *m) for i, m in enumerate(motion)]
    rows += [(" ann@X ", 100 * i, *m) for i, m in enumerate(motion[:40])]  # sent again under another spelling
    rows += [("bob@x", 10**12 + 400_000 * i, *m) for i, m in enumerate(motion[985:1_015] + motion[2_000:2_012])]
    rows += [("nine@x", i, *m) for i, m in enumerate(motion[50:59])]
    rows += [(user, i, 7.0, 7.0, 7.0) for user in ("still@x", "idle@x") for i in range(30)]
    rows += [(user, i, *m) for user in (None, "  ") for i, m in enumerate(motion[:50])]
    rows += [("gaps@x", i if i % 5 else None, *m) for i, m in enumerate(motion[:50])]
    pick.shuffle(rows)
    found = shared_motions(spark.createDataFrame(rows, ACCELEROMETER_SCHEMA).repartition(3)).collect()
    assert [tuple(r) for r in found] == [("ann@x", "bob@x", 42, 42)]
    assert shared_motions(spark.createDataFrame([], ACCELEROMETER_SCHEMA)).count() == 0
