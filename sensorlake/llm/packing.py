"""Packing documents into training sequences of a fixed length.

Sum-of-squares online packing: a window's level is the number of tokens in it,
and an array counts the partially filled windows at each level.  The next
document goes to the level (or to a new window) that makes the sum of the
squared counts smallest, which keeps the levels even and so leaves a fitting
gap for most later documents.

Every partition of the input packs its own documents, with no shuffle.  What a
document has beyond full windows is packed as one piece.  At the partition's
end the windows still open are joined and cut again into full ones, and the
rest into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tokens import text_encoder

Piece = tuple[int | None, int, int, np.ndarray]  # key, start, ids of the whole document, ids of the piece
SCHEMA = "key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class LevelPacker:
    """Places pieces shorter than ``size`` into windows by the sum-of-squares rule."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)  # partially filled windows at each level
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """The pieces of the window that this one fills, if it fills one."""
        need = len(piece[3])
        count = self.count
        # change of the sum of squares, halved, when a window moves from level h to h + need
        cost = count[need:].astype(np.float64) - count[: self.size + 1 - need] + 1
        cost[count[: self.size + 1 - need] == 0] = np.inf
        cost[-1] = 0.5 - count[self.size - need] if count[self.size - need] else np.inf  # a full window leaves the array
        cost[0] = count[need] + 0.5  # a new window
        level = int(cost.argmin())
        window = self.windows[level].pop() if level else []
        count[level] -= level > 0
        window.append(piece)
        if level + need == self.size:
            return window
        count[level + need] += 1
        self.windows[level + need].append(window)
        return None

    def rest(self) -> Iterator[Piece]:
        """The pieces of all windows still open, fullest first."""
        for level in reversed(self.windows):
            for window in level:
                yield from window


def cut_to_fit(pieces: Iterator[Piece], total: int, size: int) -> Iterator[list[Piece]]:
    """Windows of ``size``, then of falling powers of two, filled without a gap."""
    room, window = 0, []
    for key, start, whole, ids in pieces:
        while len(ids):
            if not room:
                room = size if total >= size else 1 << (total.bit_length() - 1)
            part = ids[:room]
            window.append((key, start, whole, part))
            ids, start = ids[len(part) :], start + len(part)
            room, total = room - len(part), total - len(part)
            if not room:
                yield window
                window = []


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of up to ``size`` tokens.

    Returns ``key``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` and ``ids``
    (little-endian unsigned 32-bit).  Each id lies in exactly one piece.  A null
    or empty text is its end id alone.  Null or repeated keys are packed like
    others, other columns are ignored, and an empty table gives no piece.
    """
    if size < 2 or size & (size - 1):
        raise ValueError("size must be a power of two, at least 2")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer_file), LevelPacker(size)
        sequence, done, held = TaskContext.get().partitionId() << 40, [], 0

        def close(window: list[Piece]) -> None:
            nonlocal sequence, held
            offset = 0
            for owner, start, whole, ids in window:
                done.append((owner, start, len(ids), whole, sequence, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            sequence, held = sequence + 1, held + offset

        def rows() -> pa.RecordBatch:
            nonlocal held
            columns = [pa.array(c, pa.binary() if i == 6 else pa.int64()) for i, c in enumerate(zip(*done))]
            done.clear()
            held = 0
            return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            for owner, found in zip(batch.column(0).to_pylist(), encoder.encode(x.as_py() for x in batch.column(1))):
                ids = np.append(found, end_id).astype("<u4" if end_id >> 16 else encoder.dtype)
                full = len(ids) // size * size
                for start in range(0, full, size):
                    close([(owner, start, len(ids), ids[start : start + size])])
                if full < len(ids) and (window := packer.place((owner, full, len(ids), ids[full:].copy()))):
                    close(window)
                if held >= 1 << 21:
                    yield rows()
        total = int((packer.count * np.arange(size + 1)).sum())
        for window in cut_to_fit(packer.rest(), total, size):
            close(window)
            if held >= 1 << 21:
                yield rows()
        if done:
            yield rows()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(pack, SCHEMA)
