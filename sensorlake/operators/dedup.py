"""Deduplication operators.

``keep_survivor`` picks exactly one row per key with a total order, so reruns,
retries after a lost executor and DuckDB checks all agree on the surviving
row.  Spark plans ``row_number() ... = 1`` with a partial ``WindowGroupLimit``
before the shuffle, so a hot key (one customer with many versions) is cut to
one row per map task before it moves across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__survivor_rank"


def keep_survivor(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.  Null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (null equals null).  Aggregates map-side first.

    Grouping takes 0.0 and -0.0 for one value, so the sign of a zero is a key of its own.
    """
    numbers = [c for c, kind in df.dtypes if kind in ("double", "float")]
    signs = {f"__minus_{i}": (F.col(c) == 0) & F.col(c).cast("string").startswith("-") for i, c in enumerate(numbers)}
    signed = {c: F.when(F.col(sign), F.lit(-0.0)).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, sign in zip(numbers, signs)}
    return df.withColumns(signs).distinct().withColumns(signed).drop(*signs) if numbers else df.distinct()


def count_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct row with the number of times it occurs (``copies``)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
