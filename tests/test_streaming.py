"""Streaming jobs end equal to their batch queries; restarts neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from sensorlake.schemas import STEP_TRAINER_SCHEMA
from sensorlake.session import scratch_dir
from sensorlake.streaming.silences import ALERTS, SILENCE_MS, alert_store, watch_devices


def test_silence_is_raised_early_and_corrected_by_late_readings(spark):
    root = scratch_dir(spark, "test-silences")
    day = SILENCE_MS // 7

    def alerts_after(*readings):
        """The alerts after a restart with further readings, given as device and day."""
        rows = [(None if d is None else int(d * day), serial, 1.0) for serial, d in readings]
        spark.createDataFrame(rows, STEP_TRAINER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/readings")
        stream = spark.readStream.schema(STEP_TRAINER_SCHEMA).parquet(f"{root}/readings")
        store = alert_store(spark, f"{root}/zones")
        watch_devices(stream, store, f"{root}/checkpoint")
        days = lambda t: None if t is None else t / day
        return sorted((r.serialnumber, days(r.silent_since), days(r.back_at)) for r in store.read(ALERTS).collect())

    assert alerts_after(("a", 1), ("b", 2), ("b", 8), (None, None), ("a", None)) == []
    assert alerts_after(("b", 8.5)) == [("a", 1, None)]
    assert alerts_after(("b", 30), ("a", 20), ("a", 20)) == [("a", 1, 20), ("a", 20, None), ("b", 8.5, 30)]
    assert alerts_after(("a", 10), ("a", 27), ("b", 15.5), ("b", 22.5)) == [("a", 1, 10), ("a", 10, 20), ("b", 22.5, 30)]
