"""Running the zone jobs through stored zones.

Each job reads its inputs (landing tables or the zones written before it),
declares its plan with ``sensorlake.plans.zones`` and writes its zone in a
single Spark action.  Row counts of the stages are observed during that
write and kept in the zone's commit record as run telemetry at no extra
scan.  Observed counts taken before a shuffle can count a row twice when a
stage is re-run after a lost executor, so the audit table is computed
exactly from the inputs and the committed zones (``audit_counts``).

Writes go through :class:`~sensorlake.sources.zones.ZoneStore`: a zone is
replaced only after its new version is complete.  A run has an id; rerunning
with the same id resumes it, reusing zones this run already committed and
redoing only the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.keys import norm
from sensorlake.operators.audit import StageCounts, distinct_count_with_null
from sensorlake.plans import zones as Z
from sensorlake.schemas import ZONE_TABLES
from sensorlake.sources.zones import Commit, ZoneStore

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

# Zone -> the tables it reads, in the order of the lake.
ZONE_INPUTS = {
    "customer_trusted": ("customer_landing",),
    "accelerometer_trusted": ("accelerometer_landing", "customer_trusted"),
    "customer_curated": ("customer_trusted", "accelerometer_trusted"),
    "step_trainer_trusted": ("step_trainer_landing", "customer_curated"),
    "machine_learning_curated": ("step_trainer_trusted", "accelerometer_trusted", "customer_curated"),
}


class LakeStopped(RuntimeError):
    """Raised by a stop hook to end a run part-way (used to exercise resumes)."""


def plan_zone(
    name: str,
    inputs: dict[str, DataFrame],
    counts: StageCounts | None = None,
    busy: DataFrame | None = None,
) -> DataFrame:
    """The plan of zone ``name`` over ``inputs``, with audit taps where the jobs count rows.

    ``busy`` is the busy-instant table of the time join; without it the
    training table is planned as a plain equi-join.
    """
    tap = counts.tap if counts is not None else (lambda df, _stage: df)
    if name == "customer_trusted":
        raw = tap(inputs["customer_landing"], "raw")
        filtered = tap(Z.consenting_customers(raw), "filtered")
        return tap(Z.keep_survivor(filtered, ["serialnumber"], Z.survivor_order()), "deduplicated")
    if name == "accelerometer_trusted":
        readings = tap(inputs["accelerometer_landing"], "before_join")
        keys = tap(Z.trusted_email_keys(inputs["customer_trusted"]), "customer_emails")
        return tap(Z.accelerometer_trusted_by_keys(readings, keys), "after_join")
    if name == "customer_curated":
        return Z.customer_curated(inputs["customer_trusted"], inputs["accelerometer_trusted"])
    if name == "step_trainer_trusted":
        return Z.step_trainer_trusted(inputs["step_trainer_landing"], inputs["customer_curated"])
    if name == "machine_learning_curated":
        return Z.machine_learning_curated(
            inputs["step_trainer_trusted"], inputs["accelerometer_trusted"], inputs["customer_curated"], hot_times=busy
        )
    raise KeyError(name)


class Lake:
    """The landing tables plus a zone store: runs the five jobs in order.

    Landing tables that aren't given are read from the store, like the zones.
    """

    def __init__(self, store: ZoneStore, landing: dict[str, DataFrame]):
        self.store = store
        self.spark: SparkSession = store.spark
        self.landing = dict(landing)
        self._busy: tuple[DataFrame | None] | None = None

    def busy_instants(self) -> DataFrame | None:
        """Busy instants of the time join, counted once in the landing readings.

        Trusted readings are a subset of them, so an instant that is busy
        among the trusted ones is busy here too.
        """
        if self._busy is None:
            self._busy = (Z.busy_instants(self.table("accelerometer_landing"), self.table("step_trainer_landing")),)
        return self._busy[0]

    def table(self, name: str) -> DataFrame:
        if name in self.landing:
            return self.landing[name]
        return self.store.read(name)

    def stored_inputs(self, name: str) -> dict[str, Commit]:
        """The newest commit of each table that a zone is built from, except landing tables given as they are.

        Where it is built from trusted readings, also that of the landing readings they come from.
        """
        commits = {n: self.store.current(n) for n in ZONE_INPUTS[name] if n not in self.landing}
        for kind in ("accelerometer", "step_trainer"):
            trusted, landing = commits.get(f"{kind}_trusted"), f"{kind}_landing"
            if trusted and landing not in self.landing:
                commits[landing] = self.store.commit_at(landing, trusted.info["inputs"][landing])
        return commits

    def run_job(self, name: str, run_id: str, before_commit: Callable[[str], None] | None = None) -> dict[str, int]:
        """Run one zone job: plan over stored inputs, write, then switch the zone.

        The inputs are read as of the commits that the new one names.  If the
        zone itself changes meanwhile, this fails instead of undoing the change.
        """
        number = self.store.next_number(name)
        commits = self.stored_inputs(name)
        stored = {n: self.store.read_commit(n, c) for n, c in commits.items()}
        inputs = {n: stored[n] if n in stored else self.landing[n] for n in ZONE_INPUTS[name]}
        counts = StageCounts()
        busy = self.busy_instants() if name == "machine_learning_curated" else None
        df = plan_zone(name, inputs, counts, busy)
        version = self.store.stage(name, df)
        observed = counts.values()
        if before_commit is not None:
            before_commit(name)
        info = {"run_id": run_id, "inputs": {n: c.seq for n, c in commits.items()}, "counts": observed}
        self.store.publish(name, version, info, number)
        return observed

    def audit_counts(self) -> DataFrame:
        """Exact stage counts of the two landing-to-trusted jobs over the committed zones.

        ``(job, stage, row_count)``: raw, consenting and deduplicated customer
        rows; distinct normalised trusted emails (null counted once); readings
        before and after the owner check.  One Spark job of small aggregates;
        counts of Parquet landing tables come from file metadata.
        """
        customers = self.table("customer_landing")
        trusted = self.table("customer_trusted")
        parts = [
            ("customer_trusted", "raw", customers.agg(F.count(F.lit(1)).alias("n"))),
            (
                "customer_trusted",
                "filtered",
                Z.consenting_customers(customers).agg(F.count(F.lit(1)).alias("n")),
            ),
            ("customer_trusted", "deduplicated", trusted.agg(F.count(F.lit(1)).alias("n"))),
            (
                "accelerometer_trusted",
                "customer_emails",
                distinct_count_with_null(trusted, norm("email")),
            ),
            (
                "accelerometer_trusted",
                "before_join",
                self.table("accelerometer_landing").agg(F.count(F.lit(1)).alias("n")),
            ),
            (
                "accelerometer_trusted",
                "after_join",
                self.table("accelerometer_trusted").agg(F.count(F.lit(1)).alias("n")),
            ),
        ]
        out = None
        for job, stage, df in parts:
            row = df.select(F.lit(job).alias("job"), F.lit(stage).alias("stage"), F.col("n").alias("row_count"))
            out = row if out is None else out.unionByName(row)
        return out

    def run(
        self,
        run_id: str | None = None,
        zones: tuple[str, ...] = ZONE_TABLES,
        before_commit: Callable[[str], None] | None = None,
    ) -> str:
        """Run the jobs in order.  A zone already committed by ``run_id`` is reused."""
        run_id = run_id or uuid.uuid4().hex
        for name in zones:
            current = self.store.current(name)
            if current is not None and current.info.get("run_id") == run_id:
                continue
            self.run_job(name, run_id, before_commit)
        return run_id

    def row_counts(self, zones: tuple[str, ...] = ZONE_TABLES) -> DataFrame:
        """``(table_name, row_count)`` of the stored zones, counted by Spark."""
        parts = [
            self.store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in zones
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
