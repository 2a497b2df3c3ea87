"""Finding the keys of a many-to-many equi-join that form too many pairs for one task.

The rows of each side are counted per key (combined map-side, so a busy key
moves one row per task) and the counts are joined.  Where ``m * n`` exceeds
``pairs_per_task``, both sides are split: into parts of about the square root
of that limit, or fewer rows of one side and more of the other where one is
short.  So no task forms many more pairs than the limit, and each row is copied
about as often as the square root of the number of splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root


def hot_join_keys(left_keys: DataFrame, right_keys: DataFrame, pairs_per_task: int = 2_000_000) -> DataFrame | None:
    """``(key, left_parts, right_parts)`` of every key to split, None if there is none.

    ``left_keys`` and ``right_keys`` are one-column tables of the join key.
    Counts of a superset of the joined rows are safe: they only split further.
    """

    def counts(keys: DataFrame, name: str) -> DataFrame:
        return keys.toDF("key").where("key is not null").groupBy("key").agg(F.count("*").cast("double").alias(name))

    both = counts(left_keys, "m").join(counts(right_keys, "n"), "key").where(F.col("m") * F.col("n") > pairs_per_task)
    right_rows = F.least("n", F.greatest(F.lit(pairs_per_task**0.5), pairs_per_task / F.col("m")))
    parts = both.withColumn("right_rows", right_rows).select(
        "key",
        F.ceil(F.col("m") * F.col("right_rows") / pairs_per_task).alias("left_parts"),
        F.ceil(F.col("n") / F.col("right_rows")).alias("right_parts"),
    )
    checkpoint_root(parts.sparkSession)
    hot = parts.checkpoint()
    return None if hot.isEmpty() else hot
