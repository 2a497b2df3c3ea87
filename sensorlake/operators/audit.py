"""Row-count audits collected while a job writes, instead of extra actions.

``observe`` attaches named aggregates to points of a plan; Spark fills them
during the one action that writes the zone, so counting raw, filtered and
deduplicated rows costs no extra scan.
"""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class StageCounts:
    """Named row counts observed at several points of one plan."""

    def __init__(self) -> None:
        self._obs: dict[str, Observation] = {}

    def tap(self, df: DataFrame, stage: str) -> DataFrame:
        """Return ``df`` unchanged, counting its rows under ``stage`` when it runs."""
        obs = Observation(stage)
        self._obs[stage] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def values(self) -> dict[str, int]:
        """The counts, after the action ran; a stage that Spark dropped as empty has none.

        ``Lake.audit_counts`` has exact counts of every stage.
        """
        found = {}
        for stage, observation in self._obs.items():
            with suppress(AssertionError, PySparkException, Py4JError):
                found[stage] = int(observation.get["rows"])
        return found


def distinct_count_with_null(df: DataFrame, column) -> DataFrame:
    """Exact number of distinct values of one column, null counted as one value.

    ``count(DISTINCT c)`` skips null, so this counts the rows of the distinct
    set instead.  Distinct values are aggregated map-side before the shuffle.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c.alias("v")).distinct().agg(F.count(F.lit(1)).alias("n"))
