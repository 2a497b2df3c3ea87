"""Token ids of whole texts, and flat token files for training.

A token data set is a folder of shards.  Each shard has three flat
little-endian files that can be memory-mapped: the ids of its documents one
after another (unsigned 16-bit, or 32-bit for larger vocabularies), the
documents' 64-bit offsets in them, and the documents' 64-bit keys.  A manifest
table names the shards.  A shard's place in the whole corpus is the sum of the
ids before it, taken from the manifest.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import storage

# Where a byte-level vocabulary splits a text before it merges bytes: English
# contractions, then runs of letters, numbers or other signs with one leading
# space, then white space.  LATIN limits it to characters that every version
# of Unicode classes alike; other texts go to the tokenizer as a whole.
PIECE = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_²³¹¼½¾]++| ?[\d²³¹¼½¾]++| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+"
)
LATIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-\xac\xae-ɏ–-…€]*+")


class ByteSigns(dict):
    """The printable signs that stand for a character's bytes in a byte-level vocabulary."""

    def __init__(self, byte_level):
        self.byte_level = byte_level

    def __missing__(self, code: int) -> str:
        self[code] = found = self.byte_level.pre_tokenize_str(chr(code))[0][0]
        return found


class PieceIds(dict):
    """The ids of each piece of text, merged when first asked for; up to ``remember`` pieces are kept."""

    def __init__(self, model, signs: ByteSigns, code: str, remember: int):
        self.model, self.signs, self.code, self.remember = model, signs, code, remember

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.remember:
            self.clear()
        found = array(self.code, [t.id for t in self.model.tokenize(piece.translate(self.signs))]).tobytes()
        self[piece] = found
        return found


class TextEncoder:
    """Ids of texts by a tokenizer file, remembering up to ``remember`` pieces.

    With a byte-level vocabulary each piece is merged once, as those of a
    language repeat.  The ids are those of the whole text: no merge crosses a
    piece's edge.
    """

    def __init__(self, tokenizer_file: str, remember: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = self.tokenizer.pre_tokenizer
        self.in_pieces = self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and not split.add_prefix_space
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        signs = ByteSigns(ByteLevel(add_prefix_space=False, use_regex=False))
        self.known = PieceIds(self.tokenizer.model, signs, self.dtype.char, remember)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """One array of ids per text; a null text has none."""
        for text in texts:
            if not text:
                yield np.empty(0, self.dtype)
            elif self.in_pieces and LATIN.fullmatch(text) and not any(t in text for t in self.special):
                yield np.frombuffer(b"".join(map(self.known.__getitem__, PIECE.findall(text))), self.dtype)
            else:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


_encoders: dict[str, TextEncoder] = {}


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of every text, ``end_id`` after each, in ascending order of ``key``.

    Returns the manifest: ``shard``, ``name``, ``documents``, ``null_keys``, ``tokens``.
    Null keys come first; a null or empty text is its end id alone.  Rows with
    equal keys are all kept, in the order of their texts' hashes.  Other
    columns are ignored, and an empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        dtype = encoder.dtype if end_id < 1 << 16 else np.dtype("<u4")
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        documents = nulls = tokens = 0
        files = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                files = [storage.open_output(folder, f"{name}.{kind}") for kind in ("ids", "offsets", "keys")]
            keys = batch.column(0)
            for ids in encoder.encode(x.as_py() for x in batch.column(1)):
                files[0].write(np.append(ids, end_id).astype(dtype).tobytes())
                files[1].write(np.array([tokens], "<u8").tobytes())
                tokens += len(ids) + 1
            files[2].write(keys.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            documents, nulls = documents + batch.num_rows, nulls + keys.null_count
        if files is not None:
            for file in files:
                file.close()
            row = {"shard": [shard], "name": [f"{name}/{dtype.str}"], "documents": [documents]}
            yield pa.RecordBatch.from_pydict(row | {"null_keys": [nulls], "tokens": [tokens]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    manifest = ordered.mapInArrow(write, "shard long, name string, documents long, null_keys long, tokens long")
    return storage.save_table(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token data set: ``key``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("shard").collect()  # one small row per shard
    bases = accumulate((s.tokens for s in shards), initial=0)
    placed = [(s.name, base, s.documents, s.null_keys, s.tokens) for s, base in zip(shards, bases)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name, kind = row["name"].split("/")
                with (
                    storage.open_input(folder, f"{name}.ids") as ids_file,
                    storage.open_input(folder, f"{name}.offsets") as offsets_file,
                    storage.open_input(folder, f"{name}.keys") as keys_file,
                ):
                    ids = np.frombuffer(ids_file.read_buffer(), kind)
                    offsets = np.append(np.frombuffer(offsets_file.read_buffer(), "<u8"), row["tokens"]).astype(np.int64)
                    keys = np.frombuffer(keys_file.read_buffer(), "<i8")
                    first = 0
                    while first < len(keys):  # about four million ids at a time
                        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 22), "right")) - 1)
                        cut = offsets[first : last + 1]
                        values = ids[cut[0] : cut[-1]].astype("<u4").tobytes()
                        at = (cut - cut[0]) * 4
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(keys[first:last], mask=np.arange(first, last) < row["null_keys"]),
                                pa.array(cut[:-1] + row["base"]),
                                pa.array(np.diff(cut)),
                                pa.array([values[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
                            ],
                            names=["key", "start", "n_tokens", "ids"],
                        )
                        first = last

    table = spark.createDataFrame(placed, "name string, base long, documents long, null_keys long, tokens long")
    spread = table.repartitionByRange(max(1, len(placed)), "base")
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
