"""Text quality on a graded scale, by ordinal regression.

A cumulative-link model: one weight per hashed token, shared by all grades, and
ordered thresholds between them.  It gives each text an expected grade and the
probability of reaching a given grade, by which texts are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w++|[^\w\s]++")


def hashed_tokens(text: str | None, buckets: int) -> np.ndarray:
    """Distinct buckets of a text's words, case folded, its runs of other signs, and its shares of each kind.

    The shares (capitals, signs and repeated tokens, in twentieths) stand in
    buckets of their own.  An empty or null text has those alone.
    """
    found = TOKEN.findall(text or "")
    distinct = set(found)
    capitals = sum(t.isupper() and len(t) > 1 for t in distinct) / max(1, len(distinct))
    signs = sum(not t[0].isalnum() for t in found) / max(1, len(found))
    repeats = 1 - len(distinct) / max(1, len(found))
    shape = [f"\n{kind}{int(20 * share)}" for kind, share in (("capitals", capitals), ("signs", signs), ("repeats", repeats))]
    tokens = {t.lower() for t in distinct}.union(shape)
    return np.unique(np.fromiter((crc32(t.encode("utf-8", "replace")) % buckets for t in tokens), np.int32, len(tokens)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; a text reaches grade k + 1 with the chance that its score exceeds the k-th

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))

    def score(self, tokens: np.ndarray) -> float:
        return float(self.weights[tokens].sum() / np.log1p(len(tokens)))


def rated_texts(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 8000, key: str = "doc_id", text: str = "text", grade: str = "grade"
) -> DataFrame:
    """``text`` and ``grade`` of all rated documents, or of ``max_rows`` ratings chosen by a hash of their keys.

    The choice is made among keys and grades alone; texts are fetched for the
    chosen ones.  Ratings with a null key or grade, or without a document, are
    left out; equal ones count once.
    """
    order = F.xxhash64(key)
    ratings = ratings.select(key, F.col(grade).cast("int").alias("grade")).dropna().distinct()
    share = 2 * max_rows / max(1, ratings.count())
    if share < 1:  # twice as many as wanted, so that few rows are left to sort
        ratings = ratings.where(order < int((share - 0.5) * 2**64))
    chosen = ratings.orderBy(order, "grade").limit(max_rows)
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "grade")


def fit_ordinal_model(
    rated: DataFrame,
    text: str = "text",
    grade: str = "grade",
    buckets: int = 1 << 18,
    min_rows: int = 5,
    epochs: int = 300,
    penalty: float = 1e-5,
) -> OrdinalModel:
    """Fit on texts with whole grades from 0, as many as the driver can hold the tokens of (see ``rated_texts``).

    A token counts by how many standard errors the grades of its texts are off
    those of all texts, less three: few texts are toxic, by a word or two, and
    many harmless words would otherwise outweigh these.  Tokens of fewer than
    ``min_rows`` texts get no weight.  Rows with a null text or grade are left
    out.  Without two grades, every text has the grade that there is.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [hashed_tokens(t.as_py(), buckets) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.list_(pa.int32())), batch.column(1)], names=["tokens", "grade"])

    rows = rated.select(F.col(text).cast("string").alias("text"), F.col(grade).cast("int").alias("grade")).dropna()
    found = rows.mapInArrow(features, "tokens array<int>, grade int").toArrow()
    grades = found.column("grade").to_numpy()
    levels = int(grades.max()) if len(grades) else 0
    weights = np.zeros(buckets)
    if levels < 1 or grades.min() == levels:
        return OrdinalModel(weights, np.where(np.arange(levels) < levels, -30.0, 30.0))
    tokens = found.column("tokens").combine_chunks()
    sizes = np.diff(tokens.offsets.to_numpy())
    column, row = tokens.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    value = np.repeat(1 / np.log1p(sizes), sizes)
    reached = grades[:, None] > np.arange(levels)
    share = np.clip(reached.mean(0), 1e-3, 1 - 1e-3)
    texts, telling = np.bincount(column, minlength=buckets), np.zeros(buckets)
    for level in range(levels):
        off = np.bincount(column, reached[row, level], buckets) - texts * share[level]
        telling = np.maximum(telling, np.abs(off) / np.sqrt(texts * share[level] * (1 - share[level]) + 1) - 3)
    telling[texts < min_rows] = 0
    known = telling[column] > 0
    column, row, value = column[known], row[known], (value * telling[column])[known]
    thresholds = np.log(1 / share - 1)
    squares, steps = np.full(buckets, 1e-10), np.full(levels, 1e-10)
    for _ in range(epochs):  # full-batch AdaGrad on the likelihood of each grade's interval
        score = np.bincount(row, weights[column] * value, len(sizes))
        above = np.hstack([np.ones((len(sizes), 1)), OrdinalModel(weights, thresholds).tails(score), np.zeros((len(sizes), 1))])
        at = np.arange(len(sizes))
        upper, lower = above[at, grades], above[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        error = (d_lower - d_upper) / len(sizes)  # slope of the loss by the score
        slope = np.bincount(column, error[row] * value, buckets) + penalty * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        by_level = np.zeros(levels + 2)
        np.add.at(by_level, grades, d_upper / len(sizes))
        np.add.at(by_level, grades + 1, -d_lower / len(sizes))
        steps += by_level[1:-1] ** 2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * by_level[1:-1] / np.sqrt(steps))
    return OrdinalModel(weights * telling, thresholds)


def grade_texts(
    docs: DataFrame, model: OrdinalModel, at_least: int, text: str = "text", carried: list[str] | None = None
) -> DataFrame:
    """The ``carried`` columns of ``docs`` (all, by default) with ``expected_grade`` and ``tail_probability``.

    The latter is the probability of at least grade ``at_least``.  Own columns of these names give way.  A null text is graded as an empty one.
    """
    added = ["expected_grade", "tail_probability"]
    kept = [c for c in carried or docs.columns if c.lower() not in added]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(hashed_tokens(t.as_py(), len(model.weights))) for t in batch.column(len(kept))])
            tails = model.tails(scores)
            tail = tails[:, at_least - 1] if 1 <= at_least <= tails.shape[1] else np.full(len(scores), float(at_least < 1))
            columns = [*batch.columns[:-1], pa.array(tails.sum(1)), pa.array(tail)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    schema = docs.select(*kept).schema.add("expected_grade", "double").add("tail_probability", "double")
    return docs.select(*kept, F.col(text).cast("string").alias("text to judge")).mapInArrow(judge, schema)
