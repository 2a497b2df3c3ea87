"""Session helpers: a local session for the command line, and the scratch root.

On a cluster the session is given, and ``spark.checkpoint.dir`` names a
shared folder.  Lake runs that need storage of their own (zones written by a
query, streaming checkpoints, iterative checkpoints) take a fresh folder under
it.  Only when the setting is absent, as in a local run, a temporary folder is
created and recorded as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from real shuffle sizes
# (broadcasting a key side only when it measured small) and splits skewed
# partitions; the session time zone is pinned so date conversions agree with
# epoch milliseconds in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "sensorlake") -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a new local one only if none is set.

    ``spark.checkpoint.dir`` names it; otherwise the context's checkpoint
    directory is used.  When neither exists (a local run), a temporary folder
    becomes the context's checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sensorlake-checkpoints-")
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sensorlake/{purpose}-{uuid.uuid4().hex[:12]}"
