"""Which stored zones are out of date, and what to rebuild before each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root
from sensorlake.sources.tables import read_table


def reachable(links: DataFrame) -> DataFrame:
    """All ``zone``, ``input`` that one or more of the ``links`` lead from and to.

    Each round doubles the length of the paths, so a chain of a thousand zones
    takes ten.  Circles are followed once.
    """
    checkpoint_root(links.sparkSession)
    paths, known = links.select("zone", "input").distinct().checkpoint(), -1
    while (size := paths.count()) > known:
        onward = paths.select(F.col("zone").alias("input"), F.col("input").alias("end"))
        longer = paths.join(onward, "input").select("zone", F.col("end").alias("input"))
        paths, known = paths.union(longer).distinct().checkpoint(), size
    return paths


def rebuild_plan(versions: DataFrame) -> DataFrame:
    """``zone``, ``version_id``, ``outdated_inputs`` and ``rebuild_first`` of each zone that is out of date.

    ``versions`` has ``version_id``, ``zone`` and ``built_from``, as
    :func:`sensorlake.plans.retention.stored_versions` returns them for a lake's
    own zones.  A zone is out of date if its newest version was built from an
    older version of another zone than that one's newest, or if such a zone is
    among those that it comes from.  Unknown and null ids are ignored.  Nothing
    is rebuilt here.
    """
    newest = versions.groupBy("zone").agg(F.max("version_id").alias("version_id"), F.max_by("built_from", "version_id").alias("built_from"))
    sources = newest.select("zone", F.explode("built_from").alias("version_id"))
    inputs = sources.join(versions.select("version_id", F.col("zone").alias("input")), "version_id").where("zone <> input")
    latest = newest.select(F.col("zone").alias("input"), F.col("version_id").alias("latest"))
    inputs = inputs.join(latest, "input").select("zone", "input", (F.col("version_id") < F.col("latest")).alias("outdated")).distinct()

    paths = reachable(inputs)
    outdated = inputs.where("outdated").select("zone", "input")
    changed = outdated.select("zone").distinct()
    stale = changed.union(paths.join(changed.withColumnRenamed("zone", "input"), "input", "left_semi").select("zone")).distinct()
    first = paths.where("zone <> input").join(stale.withColumnRenamed("zone", "input"), "input", "left_semi")

    def listed(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.groupBy("zone").agg(F.sort_array(F.collect_set("input")).alias(name))

    plan = newest.join(stale, "zone").join(listed(outdated, "outdated_inputs"), "zone", "left").join(listed(first, "rebuild_first"), "zone", "left")
    none = F.array().cast("array<string>")
    return plan.select("zone", "version_id", *(F.coalesce(c, none).alias(c) for c in ("outdated_inputs", "rebuild_first")))


def zone_rebuild_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zones of many lakes that are out of date, each with what to rebuild before it."""
    return rebuild_plan(read_table(spark, tables_dir, "zone_versions"))
