"""Reading sessions per owner, built without sorting any owner's readings in one task.

A session is a run of an owner's trusted readings in which consecutive
readings (by time) are at most ``gap_ms`` apart.  Sorting all readings of an
owner in one window would put a hot owner (a demo account with a large share
of all readings) into a single task.  Instead:

1. time is cut into slots no longer than the gap, so an owner's readings in one
   slot always share a session; they are reduced, map-side first, to one span
   (first and last time, number of readings), and only spans are joined,
   shuffled and sorted from there on;
2. spans are grouped by ``(owner, time bucket)``; inside a bucket a window marks
   the spans that follow a gap;
3. each bucket is reduced to one row (first and last time, number of gap
   starts), and a window over an owner's *buckets* (a few thousand rows at
   most, whatever the data volume) decides whether the bucket's first span
   continues the previous bucket's session and numbers the sessions started
   before the bucket;
4. every span gets ``session_no = sessions before its bucket + starts up to
   it in the bucket``, and sessions are aggregated map-side.

The result is the same as one sorted pass per owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.plans.jobs import zone_frames
from sensorlake.plans.zones import accelerometer_trusted

SESSION_GAP_MS = 60_000
BUCKET_MS = 3_600_000


def _whole(name: str, width: int) -> Column:
    """The integer column divided by ``width``, rounded down without a detour through floating point."""
    return F.expr(f"`{name}` div {width}L") - (F.col(name) % width < 0).cast("bigint")


def reading_spans(readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(slot, first_ts, last_ts, readings)`` per ``user`` and slot of time; a slot's times differ by the gap at most."""
    timed = readings.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    return timed.groupBy("user", _whole("timestamp", gap_ms + 1).alias("slot")).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
    )


def reading_sessions_of(readings: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``(user, session_no, session_start, session_end, readings, duration_ms, readings_per_minute)``."""
    return sessions_of_spans(reading_spans(readings, gap_ms), gap_ms, bucket_ms)


def sessions_of_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The sessions of :func:`reading_sessions_of` from the :func:`reading_spans` of the same gap."""
    r = spans.withColumn("bucket", _whole("slot", max(1, bucket_ms // (gap_ms + 1))))
    in_bucket = Window.partitionBy("user", "bucket").orderBy("slot")
    prev = F.lag("last_ts").over(in_bucket)
    marked = r.withColumn("prev", prev).withColumn(
        "gap_start", (F.col("prev").isNotNull() & (F.col("first_ts") - F.col("prev") > gap_ms)).cast("int")
    )
    starts_so_far = F.sum("gap_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("starts_in_bucket", starts_so_far)

    buckets = marked.groupBy("user", "bucket").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("gap_start").alias("gap_starts"),
    )
    by_bucket = Window.partitionBy("user").orderBy("bucket")
    opens = (F.lag("last_ts").over(by_bucket).isNull()) | (
        F.col("first_ts") - F.lag("last_ts").over(by_bucket) > gap_ms
    )
    buckets = buckets.withColumn("opens", opens.cast("int"))
    started = (F.col("opens") + F.col("gap_starts")).cast("long")
    before = F.coalesce(
        F.sum(started).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast("long")
    offsets = buckets.select("user", "bucket", "opens", before.alias("before"))

    numbered = marked.join(offsets, ["user", "bucket"], "inner").select(
        "user",
        "first_ts",
        "last_ts",
        "readings",
        (F.col("before") + F.col("opens") + F.col("starts_in_bucket")).alias("session_no"),
    )
    sessions = numbered.groupBy("user", "session_no").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("readings").alias("readings"),
    )
    duration = F.col("session_end") - F.col("session_start")
    return sessions.select(
        "user",
        F.col("session_no").cast("bigint").alias("session_no"),
        "session_start",
        "session_end",
        "readings",
        duration.alias("duration_ms"),
        F.when(duration > 0, F.col("readings") * F.lit(60000.0) / duration).alias("readings_per_minute"),
    )


def reading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every trusted owner's readings (a gap over one minute starts a new one)."""
    t = zone_frames(spark, tables_dir)
    spans = reading_spans(t["accelerometer_landing"].withColumn("user", norm("user")))
    values = [c for c in spans.columns if c != "user"]
    return sessions_of_spans(accelerometer_trusted(spans, t["customer_trusted"], values))
