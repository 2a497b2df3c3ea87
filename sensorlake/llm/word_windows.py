"""Removal of passages of whole words that a document with a smaller key holds too.

1. Every run of ``size`` words gets a Rabin-Karp hash: the polynomial of its
   words' codes, modulo 2^64, and 32 bits of a second one.
2. Tasks group the hashes of a slice of texts, then Spark brings equal hashes of
   all slices together, in buckets of hash ranges.  A slice sends each hash once,
   with its smallest key, so a frequent passage doesn't fill a bucket.
3. Hashes of which a smaller key exists go back to their documents, where the
   runs that they cover merge into intervals.

Two different runs of words share a hash with a chance of 2^-96; the words
themselves aren't compared.  A text is held whole by one task, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from sensorlake.llm import storage

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd
NO_KEY = -(1 << 63)  # documents without a key come first


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts, parted by ASCII white space, and where each text's begin and end among them."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, edges = lists.flatten().view(pa.binary()), np.asarray(lists.offsets).astype(np.int64)
    real = np.asarray(pc.greater(pc.binary_length(words), 0))  # white space at the ends gives empty words
    edges = np.append(0, np.cumsum(real))[edges - edges[0]]
    return edges, words.filter(pa.array(real)).dictionary_encode()


def polynomials(codes: np.ndarray, size: int, base: int) -> np.ndarray:
    """The Rabin-Karp hash of ``size`` codes from each position on, put together from runs of 1, 2, 4, ... codes."""
    found, length, run, step = np.zeros(len(codes) + 1, np.uint64), 0, codes, 1
    while True:
        power = np.uint64(pow(base, step, 1 << 64))
        if size & step:
            count = max(0, len(codes) - length - step + 1)
            found = found[:count] * power + run[length : length + count]
            length += step
        if length == size:
            return found
        count = max(0, len(run) - step)
        run, step = run[:count] * power + run[step : step + count], step * 2


def window_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges and words as ``split_words`` gives them; first word, hash and check of each window within a text."""
    edges, words = split_words(texts)
    _, offsets, data = words.dictionary.buffers()
    data = memoryview(data or b"")
    ends = np.frombuffer(offsets, np.int32)[: len(words.dictionary) + 1].tolist() if len(words) else []
    digests = b"".join(xxh3_128_digest(data[a:b]) for a, b in pairwise(ends))
    codes = np.frombuffer(digests, np.uint64).reshape(-1, 2)[np.asarray(words.indices)]
    hashes, checks = (polynomials(codes[:, i], size, base) for i, base in enumerate(BASES))
    sizes = np.diff(edges)
    inside = np.arange(len(hashes)) + size <= np.repeat(edges[1:], sizes)[: len(hashes)]
    first = np.flatnonzero(inside)
    return edges, words, first, hashes[first], (checks[first] >> np.uint64(32)).astype(np.uint32)


def _slices(batch: pa.RecordBatch, text: int, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``slice_bytes`` of text, one row at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        full = (ends[start - 1] if start else 0) + slice_bytes
        end = max(start + 1, int(np.searchsorted(ends, full, "right")))
        yield batch.slice(start, end - start)
        start = end


def _pack(values: np.ndarray) -> bytes:
    """Numbers by the places of their bytes, since shuffles compress rows of equal bytes well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(v.as_buffer(), np.uint8).reshape(width, -1).T for v in column]
    return np.ascontiguousarray(np.concatenate(parts or [np.empty((0, width), np.uint8)])).view(kind).ravel()


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def remove_repeated_windows(
    docs: DataFrame,
    size: int = 13,
    key: str = "doc_id",
    text: str = "text",
    slice_bytes: int = 4 << 20,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Each document without the words covered by ``size`` successive words that also stand in one with a smaller key.

    Returns the columns of ``docs`` and ``kept`` (the remaining words, joined by
    a space), ``n_words``, ``n_removed`` and ``spans``, the maximal removed runs
    as ``(start, end)`` in words; own columns of these names give way.  Windows
    are judged on the input, not on what is left.  A null text has no words, and
    a text with fewer words than ``size`` stays whole.  Null keys come before all
    others.  Rows with equal keys never remove each other's words.

    A task looks at ``slice_bytes`` of text together, and a bucket holds the
    windows of about ``bucket_bytes``; both take some twenty times that in memory.
    Executors with more of it send fewer and fuller rows with larger values.
    """
    spark = docs.sparkSession
    content = F.col(text).cast("string")
    # rows with one key are spread by their text, in case many share it
    identity = [F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_key"), F.pmod(F.xxhash64(content), F.lit(256)).cast("short").alias("_part")]
    source = docs.select(*identity, content.alias("_text"))
    total = source.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    # several for each task, so that tasks get about equal shares
    buckets = max(ceil(total / bucket_bytes), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def collect_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in _slices(batch, 2, slice_bytes)):
            piece = piece.take(pc.sort_indices(piece.column(0)))
            edges, _, first, hashes, checks = window_hashes(piece.column(2), size)
            # sort by hash and place at once: places fill the lowest bits
            low = np.uint64((1 << len(first).bit_length()) - 1)
            order = (np.sort((hashes & ~low) | np.arange(len(first), dtype=np.uint64)) & low).astype(np.int64)
            hashes, checks = hashes[order], checks[order]
            row = np.searchsorted(edges, first[order], "right") - 1
            keys, parts = np.asarray(piece.column(0))[row], np.asarray(piece.column(1))[row].astype(np.uint8)
            starts = _runs(hashes, checks)
            later = keys > np.repeat(keys[starts], np.diff(np.append(starts, len(keys))))
            again = np.flatnonzero(later)
            again = again[_runs(hashes[again], keys[again], parts[again])]
            rows = []
            for some, known in ((starts, False), (again, True)):
                bucket = ((hashes[some] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                if known:  # nothing is left to find out, so they needn't meet: spread them by document
                    bucket = (keys[some].astype(np.uint64) + parts[some]) % np.uint64(buckets)
                    by_bucket = np.argsort(bucket, kind="stable")
                    some, bucket = some[by_bucket], bucket[by_bucket]
                begin = _runs(bucket)
                for a, b in zip(begin, np.append(begin[1:], len(some))):
                    own = some[a:b]
                    check = b"" if known else _pack(checks[own])
                    rows.append((int(bucket[a]), known, _pack(hashes[own]), check, _pack(keys[own]), _pack(parts[own])))
            names = ["bucket", "known", "hashes", "checks", "keys", "parts"]
            kinds = [pa.int64(), pa.bool_()] + [pa.binary()] * 4
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    def find_repeats(bucket: pa.Table) -> pa.Table:
        """Hashes of which a smaller key exists, by document."""
        known, open_ = bucket.filter(bucket["known"]), bucket.filter(pc.invert(bucket["known"]))
        hashes, checks = _unpack(open_["hashes"], np.uint64), _unpack(open_["checks"], np.uint32)
        keys, parts = _unpack(open_["keys"], np.int64), _unpack(open_["parts"], np.uint8)
        order = np.argsort(hashes)
        if len(_runs(hashes[order], checks[order])) != len(_runs(hashes[order])):
            order = np.lexsort((checks, hashes))
        starts = _runs(hashes[order], checks[order])
        if len(starts):
            least = np.minimum.reduceat(keys[order], starts)
            order = order[keys[order] > np.repeat(least, np.diff(np.append(starts, len(order))))]
        hashes = np.concatenate([hashes[order], _unpack(known["hashes"], np.uint64)])
        keys = np.concatenate([keys[order], _unpack(known["keys"], np.int64)])
        parts = np.concatenate([parts[order], _unpack(known["parts"], np.uint8)])
        order = np.argsort(keys, kind="stable")
        return pa.table({"_key": keys[order], "_part": parts[order].astype(np.int16), "hash": hashes[order].view(np.int64)})

    windows = source.mapInArrow(collect_windows, "bucket long, known boolean, hashes binary, checks binary, keys binary, parts binary")
    repeats = windows.groupBy("bucket").applyInArrow(find_repeats, "_key long, _part short, hash long")
    with storage.shuffles_freed(spark):
        repeats = storage.save_table(repeats, f"{storage.new_folder(spark, 'word-windows')}/repeats")
    by_document = repeats.groupBy("_key", "_part").agg(F.collect_list("hash").alias("_hashes"))

    added = ("kept", "n_words", "n_removed", "spans")
    names = [c for c in docs.columns if c.lower() not in added]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in _slices(batch, len(names), slice_bytes)):
            edges, words, first, hashes, _ = window_hashes(piece.column(len(names)), size)
            row = np.searchsorted(edges, first, "right") - 1
            lists = piece.column(len(names) + 1)
            sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
            removed = np.asarray(lists.flatten()).astype(np.int64).view(np.uint64)
            tell = lambda rows: rows.astype(np.uint64) * np.uint64(BASES[0])  # keeps the hashes of rows apart
            start = first[np.isin(hashes + tell(row), removed + tell(np.repeat(np.arange(len(sizes)), sizes)))]
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + size, -1)
            gone = np.cumsum(depth[:-1]) > 0
            before = np.append(0, np.cumsum(gone))
            left = pa.ListArray.from_arrays(
                pa.array(edges - before[edges], pa.int32()), words.filter(pa.array(~gone)).dictionary_decode()
            )
            # a run begins where a removed word follows a kept one or starts its text
            text_start = np.zeros(len(words) + 1, bool)
            text_start[edges] = True
            begins = np.flatnonzero(gone & (text_start[:-1] | ~np.append(False, gone[:-1])))
            ends = np.flatnonzero(gone & (text_start[1:] | ~np.append(gone[1:], False))) + 1
            owner = np.searchsorted(edges, begins, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begins - edges[owner]), pa.array(ends - edges[owner])], ["start", "end"])
            columns = [
                pc.binary_join(left, b" ").view(pa.string()),
                pa.array(np.diff(edges)),
                pa.array(np.diff(before[edges])),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(edges))), pa.int32()), spans),
            ]
            yield pa.RecordBatch.from_arrays([*piece.columns[: len(names)], *columns], names=[*names, *added])

    run = T.StructType().add("start", "long").add("end", "long")
    schema = docs.select(*names).schema.add("kept", "string").add("n_words", "long").add("n_removed", "long").add("spans", T.ArrayType(run))
    whole = docs.select(*names, *identity, content.alias("_text")).join(by_document, ["_key", "_part"], "left")
    return whole.select(*names, "_text", "_hashes").mapInArrow(cut, schema)
