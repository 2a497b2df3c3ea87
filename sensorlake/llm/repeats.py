"""Removal of long byte strings that occurred before, in the same or an earlier document.

1. Anchors.  In every string of ``length`` bytes the gram with the smallest
   hash is its anchor.  Equal strings have equal anchors, so a string can repeat
   only where its anchor's gram does.  About one byte in forty is an anchor.
2. Anchors with equal grams are brought together.  One whose whole
   surroundings (all strings that it anchors) stood earlier is settled.
3. For the first of each kind of surroundings, the text after and before the
   anchor is ordered by suffix sorting.  The common prefixes of neighbours then
   tell which strings around it stood earlier.
4. The strings found are cut from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm import storage
from sensorlake.llm.near_duplicates import GOLDEN, mix
from sensorlake.llm.suffixes import sort_strings

GRAM = 24
NO_KEY = -(1 << 63)  # documents without a key come first
PLACE_BITS = 40  # a place is a tag of the text above a position in it, so equal keys with other texts stay apart
SLICE = 1 << 15  # bytes at a time, so that all arrays stay in the processor's cache
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position."""
    parts, size, codes = {1: BYTE_CODES[data]}, 1, BYTE_CODES[data]
    while size * 2 <= GRAM:
        codes = codes[:-size] * (mix(np.uint64([size])) | np.uint64(1)) + codes[size:]
        size *= 2
        parts[size] = codes
    rest = GRAM - size
    if rest:
        codes = codes[:-rest] * (GOLDEN | np.uint64(1)) + parts[rest][size:]
    return mix(codes)


def anchors(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of texts that stand one after another, the i-th from ``edges[i]`` to ``edges[i + 1]``.

    Returns the text and the position in it of each anchor, and the hashes of
    its gram and of its surroundings.
    """
    crossing = np.zeros(len(data) + 1, np.int32)  # whether the string from a byte on leaves its text
    np.add.at(crossing, np.maximum(edges[1:] - length + 1, edges[:-1]), 1)
    np.add.at(crossing, edges[1:], -1)
    crossing = np.cumsum(crossing, dtype=np.int32) > 0
    positions, grams = [], []
    for start in range(0, len(data) - length + 1, SLICE):
        part = data[start : start + SLICE + length - 1]
        hashes = _gram_hashes(part)
        # the smallest hash of each string, the first one if there are several
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        window, size = length - GRAM + 1, 1
        while size * 2 <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < window:
            least = np.minimum(least[: size - window], least[window - size :])
        least = least[~crossing[start : start + len(least)]]
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = at[np.diff(at, prepend=-1) != 0]
        positions.append(at + start)
        grams.append(hashes[at])
    if not positions:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    position, gram = np.concatenate(positions), np.concatenate(grams)
    new = np.diff(position, prepend=-1) != 0
    position, gram = position[new], gram[new]
    owner = np.searchsorted(edges, position, "right") - 1
    first, last = edges[owner], edges[owner + 1]
    before, after = np.minimum(position - first, length - GRAM), np.minimum(last - position, length)
    around = mix((before * 2048 + after).astype(np.uint64) + GOLDEN)
    for offset in sorted({*range(GRAM - length, length - GRAM, GRAM), length - GRAM}):  # grams that cover the surroundings
        there = np.clip(position + offset, position - before, position + after - GRAM)
        around = mix(around * GOLDEN + _hashes_at(data, there))
    return owner, position - first, gram, around


def _hashes_at(data: np.ndarray, position: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each of these positions."""
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))  # eight bytes from each byte on
    out = np.zeros(len(position), np.uint64)
    for i in range(0, GRAM, 8):
        out = mix(out + GOLDEN ^ words[position + i])
    return out


def repeated_around(right: np.ndarray, left: np.ndarray, after: np.ndarray, before: np.ndarray, group: np.ndarray, length: int):
    """Which strings around anchors stood earlier in the same group; rows are in order of occurrence.

    ``right`` holds ``length`` bytes from each anchor on and ``left`` those before
    it, backwards, of which ``after`` and ``before`` exist.  Returns the least and
    the greatest number of bytes before the anchor at which such a string
    starts, and -1 where there is none.
    """
    least, most = np.full(len(group), -1), np.full(len(group), -1)
    sides = []
    for strings in (right, left):
        order, shared = sort_strings(strings, group)
        new_group = np.concatenate([[True], group[order][1:] != group[order][:-1]])
        sides.append((order, np.where(new_group, -1, shared)))
    for ahead in range(length - GRAM + 1):
        classes = []
        for (order, shared), depth in zip(sides, (length - ahead, ahead)):
            of = np.empty(len(order), np.int64)
            of[order] = np.cumsum(shared < depth)  # rows that agree on so many bytes
            classes.append(of)
        whole = np.flatnonzero((before >= ahead) & (after >= length - ahead))
        _, first, where = np.unique(
            classes[0][whole] * (len(group) + 1) + classes[1][whole], return_index=True, return_inverse=True
        )
        again = whole[first[where] != np.arange(len(whole))]
        least[again] = np.where(least[again] < 0, ahead, least[again])
        most[again] = ahead
    return least, most


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller key, or further ahead in the same
    one; overlaps count, and strings are judged on the input.  Returns the
    columns of ``docs`` and ``kept`` (the remaining bytes), ``n_bytes``, and
    ``spans``, the maximal removed runs as ``(start, end)`` in bytes; own columns
    of these names give way.  A null text is empty.  Null keys come first.  Rows
    with equal keys and other texts are ordered by a hash; rows equal in both are
    one document, and all treated as it is.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    folder = storage.new_folder(docs.sparkSession, "repeats")
    side = length - GRAM  # bytes before an anchor that its strings can reach
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    identity = [
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_key"),
        F.shiftrightunsigned(F.xxhash64(content), PLACE_BITS + 1).alias("_tag"),
    ]
    source = docs.select(*identity, content.cast("binary").alias("_data"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(2)
            edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
            text, position, gram, around = anchors(data, edges - edges[0], length)
            owner = batch.column(0).to_numpy()[text]
            place = position + (batch.column(1).to_numpy()[text] << PLACE_BITS)
            # settle here what repeats within the batch, so that frequent passages leave it once
            order = np.lexsort((place, owner, around, gram))
            owner, place, gram, around = owner[order], place[order], gram[order], around[order]
            again = np.zeros(len(order), bool)
            again[1:] = (gram[1:] == gram[:-1]) & (around[1:] == around[:-1])
            again[1:] &= (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])
            gram = np.where(again, mix(owner.astype(np.uint64) * GOLDEN + place.astype(np.uint64)), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (gram.view(np.int64), around.view(np.int64), owner, np.where(again, -1 - place, place))],
                names=["gram", "around", "_key", "place"],
            )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows by gram, surroundings and occurrence.  ``open`` marks those that need their text compared."""
        last = None  # the row before the batch
        waiting = None  # the last first-of-its-kind, and whether it already has company
        for batch in batches:
            gram, around, owner, place = (batch.column(i).to_numpy() for i in range(4))
            if not len(gram):
                continue
            settled = place < 0
            before = last or (gram[0] ^ 1, 0, 0, 0)
            earlier = [np.concatenate([[b], c[:-1]]) for b, c in zip(before, (gram, around, owner, place))]
            same = (gram == earlier[0]) & (around == earlier[1]) & ~settled & (earlier[3] >= 0)
            copy = same & (owner == earlier[2]) & (place == earlier[3])  # the same document again
            first = np.flatnonzero(~same & ~settled)
            last = (gram[-1], around[-1], owner[-1], place[-1])
            done = np.flatnonzero((same & ~copy) | settled)
            keys, places = [owner[done]], [np.where(settled, -1 - place, place)[done]]
            marks, grams = [np.zeros(len(done), bool)], [np.zeros(len(done), np.int64)]
            f_gram, f_owner, f_place = gram[first], owner[first], place[first]
            company = np.zeros(len(first), bool)
            if waiting is not None:
                f_gram, f_owner, f_place = (np.concatenate([[w], c]) for w, c in zip(waiting, (f_gram, f_owner, f_place)))
                company = np.concatenate([[waiting[3]], company])
            if len(f_gram):
                equal = f_gram[1:] == f_gram[:-1]
                company[1:] |= equal
                company[:-1] |= equal
                waiting = (f_gram[-1], f_owner[-1], f_place[-1], company[-1])
                on = np.flatnonzero(company[:-1])
                keys.append(f_owner[on]), places.append(f_place[on]), grams.append(f_gram[on]), marks.append(np.ones(len(on), bool))
            yield rows_of(keys, places, grams, marks)
        if waiting is not None and waiting[3]:
            yield rows_of(*([np.array([w])] for w in (waiting[1], waiting[2], waiting[0], True)))

    def rows_of(keys, places, grams, marks):
        columns = [np.concatenate(c) for c in (keys, places, grams, marks)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_key", "place", "gram", "open"])

    found = (
        source.mapInArrow(find_anchors, "gram long, around long, _key long, place long")
        .repartition("gram")
        .sortWithinPartitions("gram", "around", "_key", "place")
        .mapInArrow(settle, "_key long, place long, gram long, open boolean")
    )
    position, tag = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1), F.shiftright("place", PLACE_BITS).alias("_tag")
    found = storage.save_table(found.select("_key", tag, position.alias("position"), "gram", "open"), f"{folder}/anchors")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {n: [] for n in ("_key", "_tag", "gram", "position", "before", "text")}
            for owner, mark, value, asked in zip(*(batch.column(i) for i in range(4))):
                data = value.as_buffer()
                for row in asked.as_py():
                    at = row["position"]
                    out["_key"].append(owner.as_py()), out["_tag"].append(mark.as_py())
                    out["gram"].append(row["gram"]), out["position"].append(at), out["before"].append(min(at, side))
                    out["text"].append(data[max(0, at - side) : at + length].to_pybytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, pa.binary() if n == "text" else pa.int64()) for n, v in out.items()], names=list(out)
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole groups of equal grams at a time, in order of occurrence."""
        waiting: list[pa.RecordBatch] = []

        def judged(rows: pa.Table) -> pa.RecordBatch:
            identity = np.stack([rows.column(c).to_numpy() for c in ("gram", "_key", "_tag", "position")])
            once = np.append(True, (identity[:, 1:] != identity[:, :-1]).any(0))  # a row given twice is one document
            rows = rows.filter(pa.array(once))
            texts, before = rows.column("text").to_pylist(), rows.column("before").to_numpy()
            after = np.array([len(t) for t in texts]) - before
            wide = lambda n: -(-n // 8) * 8
            right = b"".join(t[b:].ljust(wide(length), b"\0") for t, b in zip(texts, before))
            left = b"".join(t[:b][::-1].ljust(wide(side), b"\0") for t, b in zip(texts, before))
            least, most = repeated_around(
                np.frombuffer(right, np.uint8).reshape(len(texts), -1),
                np.frombuffer(left, np.uint8).reshape(len(texts), -1),
                after,
                before,
                rows.column("gram").to_numpy(),
                length,
            )
            on, at = least >= 0, rows.column("position").to_numpy()
            columns = [rows.column("_key").to_numpy()[on], rows.column("_tag").to_numpy()[on], (at - most)[on], (at - least)[on] + length]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_key", "_tag", "start", "end"])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < 20_000:
                continue
            rows = pa.Table.from_batches(waiting)
            grams = rows.column("gram").to_numpy()
            whole = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if (grams != grams[-1]).any() else 0
            if whole:
                yield judged(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
        if waiting and (rows := pa.Table.from_batches(waiting)).num_rows:
            yield judged(rows)

    document = ["_key", "_tag"]
    asked = found.where("open").groupBy(*document).agg(F.collect_list(F.struct("gram", "position")).alias("asked"))
    compared = (
        source.join(asked, document)
        .select(*document, "_data", "asked")
        .mapInArrow(surroundings, "_key long, _tag long, gram long, position long, before long, text binary")
        .repartition("gram")
        .sortWithinPartitions("gram", "_key", "_tag", "position")
        .mapInArrow(compare, "_key long, _tag long, start long, end long")
    )
    settled = found.where("not open").select(
        *document, F.greatest(F.col("position") - side, F.lit(0)).alias("start"), (F.col("position") + length).alias("end")
    )
    spans = storage.save_table(settled.unionByName(compared), f"{folder}/spans")
    by_document = spans.groupBy(*document).agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            *own, texts, starts, ends = batch.columns
            for value, start, end in zip(texts, starts, ends):
                data = value.as_py()
                sizes.append(len(data))
                runs = []
                if start.is_valid:
                    first = np.array(start.as_py(), np.int64)
                    order = np.argsort(first)
                    first, last = first[order], np.minimum(np.array(end.as_py(), np.int64)[order], len(data))
                    last = np.maximum.accumulate(last)
                    new = np.concatenate([[True], first[1:] > last[:-1]])
                    runs = list(zip(first[new].tolist(), last[np.append(new[1:], True)].tolist()))
                edges = [0, *(e for run in runs for e in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [*own, pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "kept", "n_bytes", "spans"])

    names = [c for c in docs.columns if c.lower() not in ("kept", "n_bytes", "spans")]
    carried = docs.select(*names, *identity, content.cast("binary").alias("_data"))
    run = T.StructType().add("start", "long").add("end", "long")
    schema = docs.select(*names).schema.add("kept", "binary").add("n_bytes", "long").add("spans", T.ArrayType(run))
    whole = carried.join(by_document, document, "left").select(*names, "_data", "_starts", "_ends")
    return whole.mapInArrow(cut, schema)
