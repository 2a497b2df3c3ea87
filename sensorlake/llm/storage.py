"""Binary files that tasks write to, and read from, the session's shared folder.

Spark's writers have no format for flat binary arrays or archives, so tasks
write those files themselves, each under a name of its own.  Which files count
is decided by a table that Spark commits (``save_table``): the rows of a task
that was lost or repeated never reach it, so neither do its files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import scratch_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the session's shared folder, as every executor sees it."""
    folder = scratch_dir(spark, purpose)
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)
    return folder


def open_output(folder: str, name: str):
    filesystem, path = fs.FileSystem.from_uri(folder)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_input(folder: str, name: str):
    """The file, memory-mapped where the shared folder is a mounted one."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem = fs.LocalFileSystem(use_mmap=True)
    return filesystem.open_input_file(f"{path}/{name}")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Write the rows once and read them back, which also cuts the lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go as soon as it has ended, not when the driver collects its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
