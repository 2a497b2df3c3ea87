"""Alerts for devices that stop reporting, while they are still silent.

Time is cut into spans as long as the shortest silence worth an alert, so a
silence can only lie between two spans with readings, never inside one.  The
first and last reading of each device and span is all that the stream keeps as
its state.  It doesn't depend on the order of arrival: a late reading changes
its span, however late it comes, and thereby shortens, splits or ends the
silence it falls into.

After each batch the alerts are written as a new version of their zone.  That
takes one pass over the devices' spans, whatever the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.sources.zones import ZoneStore

SILENCE_MS = 7 * 24 * 3_600_000
ALERTS = "silent_device_alerts"


def alert_store(spark: SparkSession, root: str) -> ZoneStore:
    """A store for the alerts under ``root``, empty or with those of earlier runs."""
    schema = "serialnumber string, silent_since long, back_at long"
    store = ZoneStore(spark, root, fmt="parquet", schemas={ALERTS: schema})
    if not store.exists(ALERTS):
        store.write(ALERTS, spark.createDataFrame([], schema))
    return store


def reading_spans(readings: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """The ``first`` and ``last`` reading of each device in each span of ``silence_ms``; null times don't count."""
    time = F.col("sensorreadingtime")
    spans = readings.where(time.isNotNull()).groupBy("serialnumber", F.floor(time / silence_ms).alias("span"))
    return spans.agg(F.min(time).alias("first"), F.max(time).alias("last"))


def silences(spans: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Every silence longer than ``silence_ms``; ``back_at`` is null while it lasts.

    The present is the latest reading of any device.
    """
    present = spans.agg(F.max("last")).first()[0]
    back_at = F.lead("first").over(Window.partitionBy("serialnumber").orderBy("span"))
    found = spans.select("serialnumber", F.col("last").alias("silent_since"), back_at.alias("back_at"))
    return found.where(F.coalesce("back_at", F.lit(present)) - F.col("silent_since") > silence_ms)


def watch_devices(readings: DataFrame, store: ZoneStore, checkpoint: str) -> None:
    """Bring the alerts up to date with all that the stream ``readings`` holds by now.

    ``checkpoint`` keeps the progress and the spans from one run to the next.
    A batch that is run again writes the same alerts again.
    """

    def raise_alerts(spans: DataFrame, batch_id: int) -> None:
        spans.persist()
        try:
            store.write(ALERTS, silences(spans), {"batch_id": batch_id})
        finally:
            spans.unpersist()

    stream = reading_spans(readings).writeStream.outputMode("complete").foreachBatch(raise_alerts)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
