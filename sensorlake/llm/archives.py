"""Web archives of pages: WARC records, each compressed on its own with a shared dictionary.

An archive file starts with a skippable Zstandard frame that holds the
dictionary, built from records of that file.  Every record is a frame of its
own after it, so any record can be read alone.  Pages with equal payloads are
stored once: the first is a ``response``, the others ``revisit`` it.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import storage

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _identifier(key: int | None) -> str:
    return f"<urn:x-page:{'' if key is None else key}>"


def _key(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def _record(key, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A whole WARC record.  Control characters and spaces of the url are percent-encoded."""
    block = HTTP_HEAD % len(payload) + (b"" if refers_to is not None else payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _identifier(key),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else _identifier(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    revisit_from: int = 100,
    dictionary_bytes: int = 64 << 10,
    sample_bytes: int = 4 << 20,
) -> DataFrame:
    """Write a record per page and return the table of archive files: ``name``, ``records``.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest key is the response and the others refer to it.  A null
    payload is empty.  Pages with a null key refer to the response, if there is
    one with a key, and are responses otherwise; repeated rows of the smallest
    key are all responses.  A dictionary is built from the first
    ``sample_bytes`` of a file's records, which affects its size alone.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records, waiting, held, out, compressor = f"{uuid.uuid4().hex}.warc.zst", 0, [], 0, None, None

        def start():
            try:
                dictionary = zstandard.train_dictionary(dictionary_bytes, waiting, k=256, d=8).as_bytes()
            except zstandard.ZstdError:  # too few records to learn from
                dictionary = b"".join(waiting)[-dictionary_bytes:]
            file = storage.open_output(folder, name)
            file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            shared = zstandard.ZstdCompressionDict(dictionary)
            return file, zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)

        for batch in batches:
            for page, address, text, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                refers_to = first if first is not None and first != page else None
                waiting.append(_record(page, address, (text or "").encode(), digest, refers_to, date))
                held, records = held + len(waiting[-1]), records + 1
                if held >= sample_bytes:
                    if out is None:
                        out, compressor = start()
                    for record in waiting:
                        out.write(compressor.compress(record))
                    waiting, held = [], 0
        if records:
            if out is None:
                out, compressor = start()
            for record in waiting:
                out.write(compressor.compress(record))
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [records]})

    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), payload.alias("html")
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (
        rows.where(F.octet_length("html") >= revisit_from)
        .groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    placed = rows.join(shared, "digest", "left").select("key", "url", "html", "digest", "first")
    return storage.save_table(placed.mapInArrow(write, "name string, records long"), f"{folder}/files")


def read_records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC stream."""
    lines = io.BufferedReader(stream, 1 << 20)
    while lines.readline():  # the version line
        fields = {}
        while line := lines.readline().decode().removesuffix("\r\n"):
            name, _, value = line.partition(": ")
            fields[name] = value
        yield fields, lines.read(int(fields["Content-Length"]))
        lines.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: the columns of ``RECORD_SCHEMA``.

    ``payload`` is null for a revisit; its length and digest are those of the
    payload that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with storage.open_input(folder, name) as file:
                    magic, size = struct.unpack("<II", file.read(8))
                    if magic != DICTIONARY_FRAME:
                        raise ValueError(f"{name} doesn't start with a dictionary")
                    shared = zstandard.ZstdCompressionDict(file.read(size))
                    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(file, read_across_frames=True)
                    for fields, block in read_records(frames):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kept = fields["WARC-Type"] == "response"
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kept and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append(
                            (
                                _key(fields["WARC-Record-ID"]),
                                fields.get("WARC-Target-URI"),
                                fields["WARC-Type"],
                                _key(fields.get("WARC-Refers-To")),
                                length,
                                digest,
                                payload if kept else None,
                            )
                        )
                        held += len(payload)
                        if held >= 1 << 23:
                            yield make(rows)
                            rows, held = [], 0
                if rows:
                    yield make(rows)

    files = spark.read.parquet(f"{folder}/files")
    return files.select("name").repartition(files.count() or 1, "name").mapInArrow(read, RECORD_SCHEMA)
