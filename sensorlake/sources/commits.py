"""Small files that mark something as done, complete or not there at all."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class CommitFiles:
    """The numbered markers of one folder on any Hadoop file system.

    A marker is written under another name and renamed, so a stop part-way
    leaves none.  An existing number is never replaced: of two writers that
    claim it, one fails.  Empty markers, which a store without renames may
    leave behind, count as not there, but keep their number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._folder = folder
        self._fs = self._Path(folder).getFileSystem(self._conf)
        self._context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        self._options = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        self._new_array = spark.sparkContext._gateway.new_array

    def _path(self, number: int):
        return self._Path(f"{self._folder}/{number:020d}")

    def numbers(self) -> list[int]:
        """All numbers taken, in order."""
        folder = self._Path(self._folder)
        if not self._fs.exists(folder):
            return []
        names = (s.getPath().getName() for s in self._fs.listStatus(folder))
        return sorted(int(n) for n in names if n.isdigit())

    def read(self, number: int) -> str | None:
        """The text of a complete marker."""
        if not self._fs.exists(self._path(number)):
            return None
        stream = self._fs.open(self._path(number))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8") or None
        finally:
            stream.close()

    def write(self, number: int, text: str) -> None:
        """Create a marker; fails if the number is taken by a complete one."""
        draft = self._Path(f"{self._folder}/draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        unfinished = self._fs.exists(self._path(number)) and self.read(number) is None
        options = self._new_array(self._options, 1)
        options[0] = self._options.OVERWRITE if unfinished else self._options.NONE
        self._context.rename(draft, self._path(number), options)
