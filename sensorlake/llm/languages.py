"""Language identification by the rank order of character n-grams.

A language's profile is the list of its most frequent n-grams.  A document is
compared with each profile by how far its own most frequent n-grams are out of
place there, and takes the language with the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """The character itself where it is a letter, else a space, by code point."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of letters, case folded, with word edges as spaces."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[codes]
    space = codes == 32
    codes = codes[~(space & np.roll(space, 1)) | (np.arange(len(codes)) == 0)]
    if len(codes) < 3:  # no letter
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    grams = np.concatenate([codes[codes != 32], pairs, pairs[:-1] << np.uint64(21) | codes[2:]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, the most frequent first, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def learn_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang", size: int = 300
) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, from all rows with a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts):
            codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            return codes, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = totals.setdefault(name, [])
                parts.append(ngram_counts(value.as_py()))
                if len(parts) > 500:
                    parts[:] = [merged(parts)]
        for name, parts in totals.items():
            codes, counts = merged(parts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(codes), pa.string()), "gram": codes.astype(np.int64), "n": counts}
            )

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in top.select("lang", "gram", "rank").collect():  # size rows a language
        profiles.setdefault(row.lang, []).append((row["rank"], row.gram))
    return {name: np.array([g for _, g in sorted(found)], np.uint64) for name, found in sorted(profiles.items())}


def predict_language(
    docs: DataFrame,
    profiles: dict[str, np.ndarray],
    text: str = "text",
    carried: list[str] | None = None,
    unlearned: str | None = UNDETERMINED,
) -> DataFrame:
    """The ``carried`` columns of ``docs`` (all, by default) with ``lang_pred`` and ``score``.

    Own columns of these two names give way.

    An n-gram that a profile lacks counts as the profile's length out of place.
    The score is 1 where all n-grams stand in their places and 0 where the
    profile has none of them.  A text that is null or has no letter is
    ``und`` with score 0.  When no language was learned, all others are
    ``unlearned`` with score 0.  Of languages as near, the first by name wins.
    """
    kept = [c for c in carried or docs.columns if c.lower() not in ("lang_pred", "score")]
    names, size = list(profiles), max((len(p) for p in profiles.values()), default=1)
    places = [(np.sort(p), np.argsort(p)) for p in profiles.values()]

    def guess(value: str | None) -> tuple[str | None, float]:
        codes, counts = ngram_counts(value)
        if not len(codes):
            return UNDETERMINED, 0.0
        if not names:
            return unlearned, 0.0
        top = ranked(codes, counts, size)
        distances = []
        for codes, rank in places:
            at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
            out = np.where(codes[at] == top, np.minimum(np.abs(rank[at] - np.arange(len(top))), size), size)
            distances.append(int(out.sum()))
        best = int(np.argmin(distances))
        return names[best], 1 - distances[best] / (size * len(top))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess(value.as_py()) for value in batch.column(len(kept))]
            columns = [*batch.columns[:-1], pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, F.col(text).cast("string").alias("text to judge")).mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """True for the third of documents that no profile is learned from; never for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
