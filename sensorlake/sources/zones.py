"""Versioned zone storage with an atomic switch.

A zone lives in ``<root>/<name>/``.  Every write goes to a new version folder
``v-<id>/``; only after Spark's job has committed all files is a small commit
marker ``_commits/<seq>`` created, naming that version.  Readers follow the
newest marker, so:

* a failed or killed write leaves the previous version readable, untouched;
* readers never see a partial zone (an uncommitted version is never named);
* a rerun writes a new version and switches to it, so nothing is appended.

Markers appear complete or not at all (``sources.commits``).  Old versions are left in place for
readers that are still on them; removing them is a retention decision for
the operator of the lake.

A zone can also be updated without rewriting it (``update``): the new commit
lists the segments of the previous one plus a segment of added rows, and
tombstones of removed keys.  A tombstone removes matching rows from the
segments committed before it, not from later ones, so a key removed and
added again in one update keeps its new rows.  Readers apply the tombstones
with anti joins.  ``compact`` merges a zone of many parts into one segment; when
to do so is the operator's decision.

Text formats are compressed, since zones repeat emails, serials and times in
most of their rows.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.schemas import TABLE_SCHEMAS
from sensorlake.sources.commits import CommitFiles

COMMITS = "_commits"
FILE_ROWS = 2_000_000  # a compressed text file is read by one task


@dataclass(frozen=True)
class Commit:
    seq: int
    version: str
    info: dict


@dataclass(frozen=True)
class Moved:
    """A zone at two commits, with the rows that it lost and gained; a row removed and added again is in both."""

    before: DataFrame
    after: DataFrame
    lost: DataFrame
    gained: DataFrame


class ZoneStore:
    """Zones of one lake under ``root`` (any Hadoop-compatible URI)."""

    def __init__(
        self, spark: SparkSession, root: str, fmt: str = "json", schemas: dict[str, T.StructType] | None = None
    ):
        self.spark = spark
        self._schemas = dict(TABLE_SCHEMAS, **(schemas or {}))
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._written: set[str] = set()  # folders that this object wrote; it removes no others

    # -- paths -----------------------------------------------------------
    def zone_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self.zone_dir(name)}/{COMMITS}"

    # -- commits ---------------------------------------------------------
    def _markers(self, name: str) -> CommitFiles:
        return CommitFiles(self.spark, self._commit_dir(name))

    def next_number(self, name: str) -> int:
        """The number of a zone's next commit; taken before its inputs are read, it guards against changes meanwhile."""
        return (self._markers(name).numbers() or [0])[-1] + 1

    def commits(self, name: str) -> list[Commit]:
        """Every commit of a zone, oldest first."""
        markers = self._markers(name)
        return [self._parsed(n, text) for n in markers.numbers() if (text := markers.read(n))]

    @staticmethod
    def _parsed(seq: int, text: str) -> Commit:
        info = json.loads(text)
        return Commit(seq, info["version"], info)

    def current(self, name: str) -> Commit | None:
        """The newest complete commit (one listing, one small read, however long the history)."""
        markers = self._markers(name)
        found = (self._parsed(n, text) for n in reversed(markers.numbers()) if (text := markers.read(n)))
        return next(found, None)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def current_path(self, name: str) -> str:
        """The folder of a zone's current version, which must be a single segment."""
        c = self.current(name)
        if c is None:
            raise FileNotFoundError(f"zone {name!r} has no committed version under {self.root}")
        if len(self._segments(c)) != 1 or c.info.get("tombstones"):
            raise ValueError(f"zone {name!r} is made of several parts; compact it first")
        return f"{self.zone_dir(name)}/{c.version}"

    def files(self, name: str, commit: Commit | None = None) -> tuple[int, int]:
        """Number and total size of the files that hold the rows of a commit (the current one by default)."""
        paths = [f"{self.zone_dir(name)}/{s['path']}" for s in self._segments(commit or self.current(name))]
        rows = self.spark.read.schema(self.schema(name)).format(self.fmt).load(paths)
        files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
        return tuple(files.agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0))).first())

    def compact(self, name: str, file_bytes: int = 32 << 20) -> Commit:
        """Rewrite a zone made of several parts as one segment of fewer files, of about ``file_bytes`` or as large as before.

        A zone of one part stays as it is.  The parts stay readable, and an
        update committed meanwhile makes this fail instead of being undone.
        Each task takes whole files, so no row is shuffled for it.
        """
        seq = self.next_number(name)
        c = self.current(name)
        if len(self._segments(c)) == 1 and not c.info.get("tombstones"):
            return c
        files, size = self.files(name, c)
        rows = self.read_commit(name, c).coalesce(max(1, min(files, -(-size // file_bytes))))
        info = {"replaced_seq": c.seq, "compacted": True, "inputs": c.info.get("inputs", {})}
        return self.write(name, rows, info, seq=seq)

    def _commit(self, name: str, version: str, info: dict, seq: int | None = None) -> Commit:
        """Make ``version`` current as commit ``seq``, or as the next one.

        An update names the number that it was planned for; if another writer
        took it meanwhile, this fails and the zone keeps the other's rows.
        """
        seq = seq or self.next_number(name)
        payload = dict(info, version=version, committed_at_ms=int(time.time() * 1000))
        self._markers(name).write(seq, json.dumps(payload, sort_keys=True))
        return Commit(seq, version, payload)

    # -- data ------------------------------------------------------------
    def _save(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists").format(self.fmt)
        if self.fmt in ("json", "csv", "text"):
            writer = writer.option("compression", "gzip").option("maxRecordsPerFile", FILE_ROWS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)

    def _new_name(self, name: str, prefix: str) -> str:
        part = f"{prefix}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        self._written.add(f"{self.zone_dir(name)}/{part}")
        return part

    def write(
        self,
        name: str,
        df: DataFrame,
        info: dict | None = None,
        partition_by: list[str] | None = None,
        seq: int | None = None,
    ) -> Commit:
        """Write ``df`` as a new version of zone ``name`` and switch to it, as commit ``seq`` if given."""
        version = self._new_name(name, "v")
        self._save(df, f"{self.zone_dir(name)}/{version}", partition_by)
        return self._commit(name, version, info or {}, seq)

    def update(
        self,
        name: str,
        added: DataFrame | None,
        removed: list[tuple[str, DataFrame, bool]],
        info: dict | None = None,
        base: Commit | None = None,
    ) -> Commit:
        """Add rows and remove keys without rewriting the zone; switch when all is written.

        ``base`` is the commit that the change was planned on (by default the
        current one); if the zone has moved on since, this fails.

        ``removed`` holds ``(column, one-column key table, null_safe)``: rows
        whose ``column`` equals a key (null equal to null when ``null_safe``)
        leave the zone.
        """
        seq = self.next_number(name)  # taken before the zone is read, so a later commit makes this one fail
        prev = self.current(name)
        if prev is None:
            raise FileNotFoundError(f"zone {name!r} has no version to update")
        if base is not None and base.seq != prev.seq:
            raise FileExistsError(f"zone {name!r} was changed since commit {base.seq}")
        segments = list(self._segments(prev))
        tombstones = list(prev.info.get("tombstones", []))
        for column, keys, null_safe in removed:
            tpath = self._new_name(name, "t")
            keys.select(F.col(keys.columns[0]).alias("__k")).distinct().write.mode("errorifexists").parquet(
                f"{self.zone_dir(name)}/{tpath}"
            )
            tombstones.append({"path": tpath, "seq": seq, "column": column, "null_safe": null_safe})
        version = prev.version
        if added is not None:
            version = self._new_name(name, "v")
            self._save(added, f"{self.zone_dir(name)}/{version}")
            segments.append({"path": version, "seq": seq})
        payload = dict(info or {}, segments=segments, tombstones=tombstones, replaced_seq=prev.seq)
        return self._commit(name, version, payload, seq)

    def _segments(self, commit: Commit) -> list[dict]:
        return commit.info.get("segments") or [{"path": commit.version, "seq": commit.seq}]

    def folders(self, name: str, commit: Commit) -> list[str]:
        """The folders that hold a commit's rows and removed keys."""
        parts = [*self._segments(commit), *commit.info.get("tombstones", [])]
        return [f"{self.zone_dir(name)}/{part['path']}" for part in parts]

    def commit_at(self, name: str, seq: int) -> Commit:
        text = self._markers(name).read(seq)
        if text is None:
            raise KeyError(f"zone {name!r} has no commit {seq}")
        return self._parsed(seq, text)

    def read_commit(self, name: str, commit: Commit, schema: T.StructType | None = None) -> DataFrame:
        """The rows of a zone as of ``commit``: its segments less their later tombstones."""
        parts = [self._visible(name, commit, seg, self._stored(name, seg, schema)) for seg in self._segments(commit)]
        return reduce(DataFrame.unionByName, parts)

    def _stored(self, name: str, segment: dict, schema: T.StructType | None = None) -> DataFrame:
        """All rows in the files of a segment, removed ones too."""
        return self.spark.read.schema(schema or self.schema(name)).format(self.fmt).load(f"{self.zone_dir(name)}/{segment['path']}")

    def _visible(self, name: str, commit: Commit, segment: dict, rows: DataFrame) -> DataFrame:
        """The rows of a segment that no later tombstone removes."""
        for tomb in commit.info.get("tombstones", []):
            if tomb["seq"] > segment["seq"]:
                keys = self.spark.read.parquet(f"{self.zone_dir(name)}/{tomb['path']}")
                rows = _drop_keys(rows, tomb["column"], keys, tomb["null_safe"])
        return rows

    def erase(self, name: str, kept: Callable[[DataFrame], DataFrame]) -> Commit:
        """Commit a version whose files hold only what ``kept`` leaves of the zone's rows, and no removed keys.

        Only segments whose files hold other rows are written anew.  Readers
        keep the version before; ``remove_replaced`` takes its files away.
        """
        seq, current = self.next_number(name), self.current(name)
        segments, changed = [], bool(current.info.get("tombstones"))
        for segment in self._segments(current):
            stored = self._stored(name, segment)
            rows = kept(self._visible(name, current, segment, stored))
            if rows.count() != stored.count():
                path, changed = self._new_name(name, "v"), True
                self._save(rows, f"{self.zone_dir(name)}/{path}")
                segment = dict(segment, path=path)
            segments.append(segment)
        if not changed:
            return current
        info = {"segments": segments, "replaced_seq": current.seq, "inputs": current.info.get("inputs", {})}
        return self._commit(name, segments[-1]["path"], info, seq)

    def remove_replaced(self, name: str) -> list[str]:
        """Remove the folders that only older versions of a zone use; those left, as another run wrote them.

        Readers of older versions fail from then on.
        """
        in_use = set(self.folders(name, self.current(name)))
        replaced = {folder for commit in self.commits(name) for folder in self.folders(name, commit)} - in_use
        for folder in replaced & self._written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return sorted(replaced - self._written)

    def added_since(self, name: str, seq: int, commit: Commit) -> DataFrame | None:
        """The rows that a zone which only grows gained after commit ``seq``, up to ``commit``; None if there are none."""
        segments = self._segments(commit)
        if commit.info.get("tombstones") or segments[: len(old := self._segments(self.commit_at(name, seq)))] != old:
            raise ValueError(f"zone {name!r} was rewritten since commit {seq}")
        paths = [f"{self.zone_dir(name)}/{s['path']}" for s in segments[len(old) :]]
        return self.spark.read.schema(self.schema(name)).format(self.fmt).load(paths) if paths else None

    def moved(self, name: str, old: Commit, new: Commit) -> Moved:
        """What a zone lost and gained from ``old`` to ``new``, read from the parts committed in between.

        The removed keys select the rows lost and the added segments hold those
        gained, so no whole version is compared with another.  Where the zone
        was rewritten meanwhile, all rows of both versions are given.
        """
        before, after = self.read_commit(name, old), self.read_commit(name, new)
        known, dead = self._segments(old), old.info.get("tombstones", [])
        segments, tombstones = self._segments(new), new.info.get("tombstones", [])
        if segments[: len(known)] != known or tombstones[: len(dead)] != dead:
            return Moved(before, after, before, after)
        lost, rest = before.limit(0), before
        for tomb in tombstones[len(dead) :]:
            keys = self.spark.read.parquet(f"{self.zone_dir(name)}/{tomb['path']}")
            lost = lost.unionByName(_match_keys(rest, tomb["column"], keys, tomb["null_safe"], "left_semi"))
            rest = _drop_keys(rest, tomb["column"], keys, tomb["null_safe"])
        gained = [self._visible(name, new, seg, self._stored(name, seg)) for seg in segments[len(known) :]]
        return Moved(before, after, lost, reduce(DataFrame.unionByName, gained, after.limit(0)))

    def stage(self, name: str, df: DataFrame) -> str:
        """Write a version without switching to it; ``publish`` makes it current."""
        version = self._new_name(name, "v")
        self._save(df, f"{self.zone_dir(name)}/{version}")
        return version

    def publish(self, name: str, version: str, info: dict | None = None, seq: int | None = None) -> Commit:
        """Make a staged version current, as commit ``seq`` if given; fails if another writer took that number."""
        return self._commit(name, version, info or {}, seq)

    def schema(self, name: str) -> T.StructType:
        return self._schemas[name]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a zone, read with its declared schema."""
        c = self.current(name)
        if c is None:
            raise FileNotFoundError(f"zone {name!r} has no committed version under {self.root}")
        return self.read_commit(name, c, schema)


def _drop_keys(df: DataFrame, column: str, keys: DataFrame, null_safe: bool) -> DataFrame:
    return _match_keys(df, column, keys, null_safe, "left_anti")


def _match_keys(df: DataFrame, column: str, keys: DataFrame, null_safe: bool, how: str) -> DataFrame:
    k = keys.select(F.col(keys.columns[0]).alias("__drop_k"))
    cond = df[column].eqNullSafe(k["__drop_k"]) if null_safe else df[column] == k["__drop_k"]
    return df.join(k, cond, how)
