"""Ingest of the raw landing lines, as callables of ``(spark, tables_dir)``.

The raw lines are read from ``landing_lines``; see
:mod:`sensorlake.sources.raw_lines` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import scratch_dir
from sensorlake.sources import raw_lines as R
from sensorlake.sources.tables import read_table


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify(read_table(spark, tables_dir, "landing_lines"))


def customer_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customer rows from the raw customer lines."""
    return R.typed_rows(_classified(spark, tables_dir), "customer")


def accelerometer_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accelerometer rows from the raw accelerometer lines."""
    return R.typed_rows(_classified(spark, tables_dir), "accelerometer")


def step_trainer_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed step-trainer rows from the raw step-trainer lines."""
    return R.typed_rows(_classified(spark, tables_dir), "step_trainer")


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot become a row, with the reason, stored with their counts per entity."""
    return R.store_quarantine(_classified(spark, tables_dir), scratch_dir(spark, "quarantine"))


def landing_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and column: values present in good lines and those that failed to convert."""
    return R.cast_failures(_classified(spark, tables_dir))


def landing_key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key spelling in good raw lines, folded, and whether the schema knows it."""
    return R.key_spellings(_classified(spark, tables_dir))


def landing_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred column types per landing zone from its raw JSON lines."""
    return R.inferred_schema(_classified(spark, tables_dir))


class IngestStopped(RuntimeError):
    """Raised by a stop hook to end an ingest run before its commit."""


def landing_lines_incremental_ingest(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Ingest the raw landing files in deliveries, one run per delivery window.

    Deliveries are cut by ``file_modified`` at evenly spaced quantiles of the
    files' delivery times.  The second run is stopped after writing its
    outputs but before its commit, and the run after it takes its files
    again.  Returns the status of every line over all committed runs.
    """
    from sensorlake.sources.ingest_log import IngestLog

    lines = read_table(spark, tables_dir, "landing_lines")
    log = IngestLog(spark, scratch_dir(spark, "landing-ingest"))
    delivered = lines.select("file_path", F.col("file_modified").cast("timestamp").alias("m")).distinct()
    probs = [i / runs for i in range(1, runs)]
    cut_row = delivered.agg(F.percentile_approx(F.col("m").cast("double"), probs, 10000).alias("q")).first()
    cuts = [float(c) for c in (cut_row["q"] or [])] if cut_row else []

    def stop() -> None:
        raise IngestStopped("stopped before commit")

    for i, cut in enumerate(cuts):
        window = lines.where(F.col("file_modified").cast("timestamp").cast("double") <= F.lit(cut))
        if i == 1:
            try:
                log.run(window, before_commit=stop)
            except IngestStopped:
                pass
        log.run(window)
    log.run(lines)
    return log.read("landing_status")
