"""Which superseded zone versions can go, and the files that nobody needs after that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.sources.tables import read_table
from sensorlake.sources.zones import ZoneStore


def removable_versions(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """Superseded versions that nobody needs, with the files that no needed version holds.

    Needed are the newest version of each zone, the versions that these were
    built from (the next refresh reads the changes since then), and those of
    reads that have not ended.  Nothing is removed here.
    """
    by_age = Window.partitionBy("zone").orderBy("version_id")
    aged = versions.withColumn("newest", F.lead("version_id").over(by_age).isNull())
    aged = aged.withColumn("superseded_at", F.lead("committed_at").over(by_age))
    sources = aged.where("newest").select(F.explode("built_from").alias("needed_id"))
    in_use = reads.where("ended_at is null").select(F.col("version_id").alias("needed_id"))
    needed = aged.where("newest").select(F.col("version_id").alias("needed_id")).unionByName(sources).unionByName(in_use).distinct()
    is_needed = F.col("version_id") == F.col("needed_id")
    held = aged.join(needed, is_needed, "left_semi").select(F.explode("files").alias("file")).distinct()
    free = aged.join(needed, is_needed, "left_anti").select("zone", "version_id", "superseded_at", "files")
    files = free.select("version_id", F.explode("files").alias("file")).where("file is not null").join(held, "file", "left_anti")
    listed = files.groupBy("version_id").agg(F.sort_array(F.collect_set("file")).alias("removable_files"))
    none = F.array().cast("array<string>")
    return free.join(listed, "version_id", "left").select(
        "zone", "version_id", "superseded_at", F.coalesce("removable_files", none).alias("removable_files")
    )


def stored_versions(store: ZoneStore, zones: list[str]) -> DataFrame:
    """The commits of a lake's own zones as input of :func:`removable_versions`.

    ``files`` are the folders of a version's rows and removed keys.  ``seq`` is
    the zone's own number of the commit.
    """
    commits = [(zone, commit) for zone in zones for commit in store.commits(zone)]
    ids = {(zone, commit.seq): number for number, (zone, commit) in enumerate(commits, 1)}
    rows = [
        (
            ids[zone, commit.seq],
            zone,
            commit.seq,
            commit.info["committed_at_ms"],
            [ids[source] for source in (commit.info.get("inputs") or {}).items() if source in ids],
            store.folders(zone, commit),
        )
        for zone, commit in commits
    ]
    columns = "version_id long, zone string, seq long, committed_at long, built_from array<long>, files array<string>"
    return store.spark.createDataFrame(rows, columns)


def lake_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded versions of many lakes' zones that an operator can remove safely, and their files."""
    return removable_versions(read_table(spark, tables_dir, "zone_versions"), read_table(spark, tables_dir, "zone_reads"))
