"""Exactly-once ingest of raw landing files, run after run.

Every run takes the files not yet processed (anti-join on ``file_path``
against the log of committed runs, so a file that arrives late, with an old
date in its path, is still picked up once), classifies their lines and
writes, each into a folder of its own for the run:

* the typed rows per entity (``<entity>_landing``),
* the quarantined lines (``landing_quarantine``),
* the status of every line (``landing_status``),
* the processed files (``_files``).

Only then is a commit marker ``_runs/<seq>`` created; readers take the
folders of committed runs only.  A run that stops before its marker leaves
folders nobody reads, and the next run processes those files again, so no
line is lost or doubled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schemas import ENTITY_SCHEMAS
from sensorlake.sources import raw_lines as R
from sensorlake.sources.commits import CommitFiles

OUTPUTS = ("landing_status", "landing_quarantine", "_files") + tuple(f"{e}_landing" for e in ENTITY_SCHEMAS)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("file_modified", T.TimestampType())]
)


def _typed_schema(entity: str) -> T.StructType:
    return T.StructType(
        [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
        + list(ENTITY_SCHEMAS[entity].fields)
    )


def output_schema(name: str) -> T.StructType:
    if name == "landing_status":
        return STATUS_SCHEMA
    if name == "landing_quarantine":
        return QUARANTINE_SCHEMA
    if name == "_files":
        return FILES_SCHEMA
    return _typed_schema(name[: -len("_landing")])


class IngestLog:
    """Committed ingest runs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers = CommitFiles(spark, f"{self.root}/_runs")

    def runs(self) -> list[dict]:
        """The committed runs, oldest first."""
        return [json.loads(text) for n in self._markers.numbers() if (text := self._markers.read(n))]

    def read(self, name: str) -> DataFrame:
        """All committed rows of one output."""
        paths = [f"{self.root}/{name}/run-{r['token']}" for r in self.runs()]
        reader = self.spark.read.schema(output_schema(name))
        if not paths:
            return self.spark.createDataFrame([], output_schema(name))
        return reader.parquet(*paths)

    def pending(self, lines: DataFrame) -> DataFrame:
        """Lines of files no committed run has processed."""
        done = self.read("_files").select("file_path")
        return lines.join(done, "file_path", "left_anti")

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of raw lines as run ``batch_id + 1``; a committed batch is skipped.

        A log fed by a stream takes its run numbers from the batch ids, so
        the check is one existence test, however many batches came before.
        """
        seq = batch_id + 1
        if self._markers.read(seq):
            return
        self._ingest(lines, None, {"batch_id": batch_id}, seq)

    def run(self, lines: DataFrame, before_commit: Callable[[], None] | None = None) -> int:
        """Process the pending files of ``lines``; returns the number of files taken."""
        # the number is taken before the files are looked up: of two runs at once, which
        # may take the same files, only one can commit
        seq = (self._markers.numbers() or [0])[-1] + 1
        return self._ingest(self.pending(lines), before_commit, {}, seq)

    def _ingest(
        self, batch: DataFrame, before_commit: Callable[[], None] | None, info: dict, seq: int
    ) -> int:
        token = uuid.uuid4().hex
        classified = R.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files = classified.select("file_path", F.col("file_modified").cast("timestamp")).distinct()
            n_files = files.count()
            if n_files == 0:
                return 0
            outputs = {
                "landing_status": R.statuses(classified),
                "landing_quarantine": R.quarantine(classified),
                "_files": files,
            }
            for entity in ENTITY_SCHEMAS:
                outputs[f"{entity}_landing"] = R.typed_rows(classified, entity)
            for name, df in outputs.items():
                df.write.mode("errorifexists").parquet(f"{self.root}/{name}/run-{token}")
        finally:
            classified.unpersist()
        if before_commit is not None:
            before_commit()
        self._markers.write(seq, json.dumps(dict(info, seq=seq, token=token, files=n_files)))
        return n_files
