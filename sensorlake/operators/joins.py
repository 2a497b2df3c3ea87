"""Join operators of the lake.

The four key joins of the zone jobs keep left rows whose key occurs on the
right and take no right columns, so they are left semi joins: the output can
never multiply a left row, and Spark may broadcast the key side when its
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
(AQE decides at run time from the real shuffle size, so nothing unbounded is
ever broadcast on a guess).  A sort-merge semi join with a hot key is split by
AQE's skew-join handling.

The time join is the one many-to-many join.  Hot instants (many devices read
at the same millisecond) are split across tasks by salting, see
``salted_equi_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, PART = "__key", "__part"
PARTS = 8  # tasks that share the rows of one key


def semi_join(left: DataFrame, left_key: Column, keys: DataFrame, spread: Column | None = None) -> DataFrame:
    """Left rows whose ``left_key`` equals some value of the one-column ``keys`` table.

    Null never matches.  The key table is deduplicated first: when it is
    derived from a fact table this aggregates map-side and shrinks the build
    side to one row per key.

    With ``spread``, a left column that differs among the rows of a key, these
    rows are dealt over several tasks.  Otherwise a busy key's rows would all
    meet in one, here and in whatever groups the result by more than the key.
    """
    (kname,) = keys.columns
    k = keys.select(F.col(kname).alias(KEY)).where(F.col(KEY).isNotNull())
    if spread is None:
        k = k.distinct()
        return left.join(k, left_key == k[KEY], "left_semi")
    k = _for_every_part(k).distinct()
    return left.join(k, _in_part(left_key, spread, k), "left_semi")


def _for_every_part(keys: DataFrame) -> DataFrame:
    """``keys`` once for each task that shares the rows of a key."""
    return keys.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias(PART))


def _in_part(left_key: Column, spread: Column, keys: DataFrame) -> Column:
    return (left_key == keys[KEY]) & (F.pmod(F.xxhash64(spread), F.lit(PARTS)) == keys[PART])


def lookup_join(left: DataFrame, left_key: Column, table: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left rows with the other columns of ``table``, which has one row per ``key``; rows without a match are dropped.

    ``spread`` deals the rows of a key over several tasks as in :func:`semi_join`.
    After a semi join on the same columns the left rows are already where they have to be.
    """
    k = _for_every_part(table.withColumnRenamed(key, KEY))
    return left.join(k, _in_part(left_key, spread, k), "inner").drop(KEY, PART)


def anti_join(left: DataFrame, left_key: Column, keys: DataFrame) -> DataFrame:
    """Left rows whose ``left_key`` is null or equals no value of ``keys``."""
    (kname,) = keys.columns
    k = keys.select(F.col(kname).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    return left.join(k, left_key == k[KEY], "left_anti")


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that sorts and merges both sides, whatever their size.

    A broadcast table is built in the driver's memory.  This is for joins whose
    smaller side grows with the data too.
    """
    return df.hint("merge")


def salted_equi_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str, hot: DataFrame | None) -> DataFrame:
    """Inner equi-join that spreads the pairs of hot keys over several tasks.

    ``hot`` is the ``(key, left_parts, right_parts)`` table of
    :func:`sensorlake.operators.skew.hot_join_keys`.  Rows at other keys join
    as usual.  Those at a hot key get a part of their side, and a copy for each
    part of the other side, so every pair still meets exactly once.  The part
    comes from the row's values and, for identical rows, their number, so a task
    that is run again sends the same rows to the same places.
    """
    right = never_broadcast(right)
    if hot is None:
        return left.join(right, left[left_key] == right[right_key], "inner")
    keys = hot.select("key")
    plain = left.join(keys, left[left_key] == keys["key"], "left_anti")
    plain = plain.join(right, plain[left_key] == right[right_key], "inner")

    def parts(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        row = F.xxhash64(*side.columns)
        same = Window.partitionBy(key, row).orderBy(F.lit(0))
        busy = side.join(hot, side[key] == hot["key"]).withColumn("__number", F.row_number().over(same))
        busy = busy.withColumn(f"__{own}", F.pmod(F.xxhash64(row, "__number"), own))
        busy = busy.withColumn(f"__{other}", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
        return busy.select(*side.columns, f"__{own}", f"__{other}")

    split = ["__left_parts", "__right_parts"]
    a, b = parts(left, left_key, "left_parts", "right_parts"), parts(right, right_key, "right_parts", "left_parts")
    meet = (a[left_key] == b[right_key]) & (a[split[0]] == b[split[0]]) & (a[split[1]] == b[split[1]])
    return plain.union(a.join(b, meet, "inner").select(*(a[c] for c in left.columns), *(b[c] for c in right.columns)))
