"""Bounded-error summaries that scan a table once with fixed memory per task.

All are Spark built-ins, merged map-side like any partial aggregate:

* ``approx_count_distinct`` - HyperLogLog++; relative standard error ``rsd``.
* ``approx_top_k``          - frequent-items sketch; count error at most
  about ``3.5 / map size`` of all rows, where the map holds
  ``max_tracked`` items (about 0.02% for 10,000).
* ``percentile_approx``     - quantile summary; rank error at most
  ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_count(value: Column, rsd: float = 0.005) -> Column:
    """Aggregate: the estimated number of distinct non-null ``value`` (as a double)."""
    return F.approx_count_distinct(value, rsd).cast("double")


def heavy_hitters(df: DataFrame, value: Column, share: float, slack: float = 0.0005, max_tracked: int = 10000) -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, with estimated counts.

    A value is reported when its estimate reaches ``share - slack`` of the
    rows, so a value at exactly ``share`` is never missed for a sketch error
    below ``slack``; values under ``share - 2 * slack`` are never reported.
    The candidate list is cut at ``1 / (share - slack)`` items, the most that
    can reach the threshold, so its size is bounded whatever the data.
    """
    k = int(1.0 / max(share - slack, 1e-9)) + 1
    v = value.alias("__v")
    summary = df.select(v).where(F.col("__v").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(__v, {k}, {max_tracked})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("value"), F.col("t.count").cast("double").alias("estimate"), "n")
        .where(F.col("estimate") >= F.lit(share - slack) * F.col("n"))
        .drop("n")
    )


def approx_quantiles(df: DataFrame, value: Column, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability ``p`` with an input value near rank ``p * n``."""
    ps = list(probabilities)
    q = df.agg(F.percentile_approx(value, ps, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.array(*[F.lit(float(p)) for p in ps])).alias("i", "p"), "q"
    ).select(F.col("p").cast("double").alias("p"), F.col("q")[F.col("i")].cast("double").alias("value"))
