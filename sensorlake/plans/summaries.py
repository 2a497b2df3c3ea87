"""Stored summaries of the measured distances, one for each hour, that answer any longer period.

A summary is a KLL sketch: it keeps a bounded sample of the distances with
their weights, and summaries of several hours merge into one with the same
error.  Later readings are merged into the summaries of their hours, so no
reading is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.plans.jobs import zone_frames
from sensorlake.session import scratch_dir
from sensorlake.sources.zones import ZoneStore

SUMMARIES = "distance_summaries"
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
SIZE = 1000  # of a sketch; ranks are off by about a third of a per cent at most
HOUR_MS = 3_600_000


def summary_store(spark: SparkSession, root: str) -> ZoneStore:
    """The stored summaries under ``root``, new or from earlier runs."""
    schema = T.StructType().add("hour", "long").add("summary", "binary")
    return ZoneStore(spark, root, fmt="parquet", schemas={SUMMARIES: schema})


def add_readings(store: ZoneStore, readings: DataFrame, batch: str) -> bool:
    """Merge a batch of step-trainer readings into the summaries of their hours; False if it was merged before.

    Readings with a null time or distance, or one that is not a number, don't count.
    """
    number, current = store.next_number(SUMMARIES), store.current(SUMMARIES)
    known = current.info["batches"] if current else []
    if batch in known:
        return False
    value = F.col("distancefromobject")
    counted = readings.where(F.col("sensorreadingtime").isNotNull() & value.isNotNull() & ~F.isnan(value))
    hour = F.floor(F.col("sensorreadingtime") / HOUR_MS).alias("hour")
    new = counted.groupBy(hour).agg(F.kll_sketch_agg_double(value, SIZE).alias("summary"))
    info = {"batches": [*known, batch]}
    if current is None:
        store.write(SUMMARIES, new, info, seq=number)
        return True
    new = new.persist()  # both removes and adds rows
    stored = store.read_commit(SUMMARIES, current).join(new.select("hour"), "hour", "left_semi")
    merged = stored.unionByName(new).groupBy("hour").agg(F.kll_merge_agg_double("summary", SIZE).alias("summary"))
    store.update(SUMMARIES, merged, [("hour", new.select("hour"), False)], info, current)
    new.unpersist()
    return True


def quantiles_by_period(summaries: DataFrame) -> DataFrame:
    """``period`` (day, month or year, in UTC), ``period_start``, ``p``, ``readings`` and ``value``, from the summaries alone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    starts = [F.struct(F.lit(p).alias("period"), F.trunc(day, p).cast("date").alias("period_start")) for p in ("month", "year")]
    starts.append(F.struct(F.lit("day").alias("period"), day.alias("period_start")))
    periods = summaries.select("summary", F.inline(F.array(*starts)))
    merged = periods.groupBy("period", "period_start").agg(F.kll_merge_agg_double("summary", SIZE).alias("summary"))
    values = [F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias("value")) for p in QUANTILES]
    counted = merged.select("period", "period_start", F.kll_sketch_get_n_double("summary").alias("readings"), F.inline(F.array(*values)))
    return counted.select("period", "period_start", "p", "readings", "value")


def distance_quantiles_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the trusted distances for each day, month and year, from stored hourly summaries."""
    store = summary_store(spark, scratch_dir(spark, "summaries"))
    add_readings(store, zone_frames(spark, tables_dir)["step_trainer_trusted"], "all")
    return quantiles_by_period(store.read(SUMMARIES))
