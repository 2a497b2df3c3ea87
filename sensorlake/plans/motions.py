"""Accounts that recorded the same movement, whatever their clocks showed.

Each account's readings are put in order and numbered.  Every ten successive
ones that show any movement get a key made of their measured values alone; two
accounts with a key in common hold the same movement.

No account is ordered in one task: readings are numbered within an hour, after
those of the hours before, and keys are made from a thousand successive
readings and the few after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import norm
from sensorlake.session import checkpoint_root
from sensorlake.sources.tables import read_table

STRETCH = 10
PERIOD_MS = 3_600_000
BLOCK = 1_000


def _numbered(readings: DataFrame) -> DataFrame:
    """The different readings of each ``account`` without nulls, numbered by time in ``place``."""
    known = readings.select(norm("user").alias("account"), F.col("timestamp").alias("t"), "x", "y", "z").dropna()
    known = known.where("account <> ''").distinct().withColumn("period", F.floor(F.col("t") / PERIOD_MS))
    before = Window.partitionBy("account").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    sizes = known.groupBy("account", "period").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("account", "period", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("account", "period").orderBy("t", "x", "y", "z"))
    known = known.withColumn("within", within)
    return known.join(sizes, ["account", "period"]).select(
        "account", (F.col("earlier") + F.col("within")).alias("place"), F.xxhash64("x", "y", "z").alias("motion")
    )


def _block(place: Column) -> Column:
    return F.floor(place / BLOCK)


def _stretches(numbered: DataFrame) -> DataFrame:
    """``account``, ``place`` and ``key`` of each stretch, by its first reading; 128 bits tell keys apart."""
    place = F.col("place")
    blocks = F.array_distinct(F.array(_block(place), _block(place - STRETCH + 1)))
    following = Window.partitionBy("account", "block").orderBy("place").rowsBetween(0, STRETCH - 1)
    rows = numbered.withColumn("block", F.explode(blocks)).withColumn("motions", F.collect_list("motion").over(following))
    motions = F.col("motions")
    whole = (F.col("block") == _block(place)) & (F.size(motions) == STRETCH)
    key = F.struct(F.xxhash64(motions).alias("a"), F.xxhash64(F.lit(1), motions).alias("b"))
    return rows.where(whole & (F.array_min(motions) != F.array_max(motions))).select("account", "place", key.alias("key"))


def _covered(met: DataFrame) -> DataFrame:
    """How many readings of ``account`` lie in the stretches that it shares with ``other``."""
    pair = ["account", "other"]

    def new(gap: Column) -> Column:
        return F.coalesce(F.least(gap, F.lit(STRETCH)), F.lit(STRETCH))

    in_block = Window.partitionBy(*pair, "block").orderBy("place")
    gaps = met.withColumn("block", _block(F.col("place"))).withColumn("gap", F.col("place") - F.lag("place").over(in_block))
    blocks = gaps.groupBy(*pair, "block").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.sum(new(F.col("gap"))).alias("n"))
    gap = F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("block"))
    return blocks.withColumn("n", F.col("n") - STRETCH + new(gap)).groupBy(*pair).agg(F.sum("n").alias("readings"))


def shared_motions(readings: DataFrame) -> DataFrame:
    """``user_a``, ``user_b`` and how many readings of each lie in movements that both recorded.

    A movement is ten successive readings that aren't all the same.  Readings
    with a null, and those of null or blank users, don't count; nor do repeats.
    """
    checkpoint_root(readings.sparkSession)
    stretches = _stretches(_numbered(readings)).checkpoint()
    shared = stretches.groupBy("key").agg(F.min("account").alias("least"), F.max("account").alias("most"))
    held = stretches.join(shared.where("least <> most").select("key"), "key", "left_semi").checkpoint()
    others = held.select("key", F.col("account").alias("other")).distinct()
    covered = _covered(held.join(others, "key").where("account <> other").select("account", "other", "place"))
    first = F.col("account") < F.col("other")
    return covered.groupBy(F.least("account", "other").alias("user_a"), F.greatest("account", "other").alias("user_b")).agg(
        F.sum(F.when(first, F.col("readings"))).alias("readings_a"), F.sum(F.when(~first, F.col("readings"))).alias("readings_b")
    )


def shared_motion_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts whose landing readings hold the same movement."""
    return shared_motions(read_table(spark, tables_dir, "accelerometer_landing"))
