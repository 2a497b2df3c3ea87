"""Exact search for the largest inner products of query vectors with all vectors.

Vectors are sorted by length and cut into buckets.  A query's current k-th best
product, divided by its own length and the bucket's largest, is the cosine that
a vector of the bucket must reach.  Above 1 the bucket is skipped.  A high
cosine limits each coordinate of a fitting vector, so those outside the range
of the query's largest coordinate are skipped; a low one limits its length.
The products of all that remain are computed.

Queries are taken in blocks of bounded size, one after another.  Each block is
sent to all tasks, and its result is stored before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm import storage

HIGH_COSINE = 0.7


class QueryBlock:
    """Queries of one dimension, and the best ``k`` products that each has met."""

    def __init__(self, queries: np.ndarray, keys: np.ndarray, matrix: np.ndarray, k: int):
        self.queries, self.keys, self.matrix, self.k = queries, keys, matrix, k
        self.lengths = np.linalg.norm(matrix, axis=1)
        units = matrix / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.abs(units).argmax(1)
        self.peak = units[np.arange(len(units)), self.focus]
        self.bound = np.full(len(keys), -np.inf)  # the k-th best product so far
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))  # row, key, product

    def offer(self, keys: np.ndarray, bucket: np.ndarray) -> None:
        """Meet the vectors of a bucket, longest first."""
        lengths = np.linalg.norm(bucket, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(self.bound > 0, self.bound / (self.lengths * lengths[0]), -1)
        cosine = cosine * (1 - 1e-9)  # on the safe side of rounding
        found = [self.best]
        low = np.flatnonzero(cosine < HIGH_COSINE)
        if len(low):
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where(self.bound[low] > 0, self.bound[low] / self.lengths[low], 0).min() * (1 - 1e-9)
            found.append(self._products(low, keys, bucket, np.arange(np.searchsorted(-lengths, -least, "right"))))
        high = np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1))
        if len(high):
            units = bucket / np.maximum(lengths, 1e-300)[:, None]
            spread = np.sqrt((1 - cosine[high] ** 2) * (1 - self.peak[high] ** 2)) + 1e-9
            # a unit vector at cosine c or more has its coordinate within these ends, unless the peak itself is closer
            lowest = np.where(self.peak[high] <= -cosine[high], -1, cosine[high] * self.peak[high] - spread)
            highest = np.where(self.peak[high] >= cosine[high], 1, cosine[high] * self.peak[high] + spread)
            for f in np.unique(self.focus[high]):
                same = self.focus[high] == f
                inside = (units[:, f] >= lowest[same].min()) & (units[:, f] <= highest[same].max())
                found.append(self._products(high[same], keys, bucket, np.flatnonzero(inside)))
        row, key, product = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((key, -product, row))
        row, key, product = row[order], key[order], product[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.best = row[place < self.k], key[place < self.k], product[place < self.k]
        last = place == self.k - 1
        self.bound[row[last]] = np.maximum(self.bound[row[last]], product[last])

    def _products(self, rows: np.ndarray, keys: np.ndarray, bucket: np.ndarray, some: np.ndarray):
        product = self.matrix[rows] @ bucket[some].T
        at, of = np.nonzero((product >= self.bound[rows, None]) & (self.keys[rows, None] != keys[some]))
        return rows[at], keys[some][of], product[at, of]


def _blocks(table: pa.Table, k: int) -> dict[int, QueryBlock]:
    """The collected queries by dimension."""
    sizes = np.array([len(v) for v in table.column("vector")])
    return {
        int(d): QueryBlock(
            np.flatnonzero(sizes == d),
            table.column("key").to_numpy()[sizes == d],
            np.array(table.column("vector").filter(pa.array(sizes == d)).to_pylist(), np.float64),
            k,
        )
        for d in np.unique(sizes)
    }


def _meet(blocks: dict[int, QueryBlock], batch: pa.RecordBatch | pa.Table, bucket_rows: int) -> None:
    """Offer the vectors of a batch by falling length; a batch can hold rows of several files, in any order."""
    keys, vectors = batch.column("key").to_numpy(), batch.column("vector")
    order = np.argsort(-batch.column("length").to_numpy(), kind="stable")
    sizes = np.asarray(pa.compute.list_value_length(vectors))
    for d, block in blocks.items():
        own = order[sizes[order] == d]
        for first in range(0, len(own), bucket_rows):
            some = own[first : first + bucket_rows]
            values = vectors.take(pa.array(some))
            values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
            block.offer(keys[some], values.flatten().to_numpy().reshape(len(some), d))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    query_block: int = 8192,
    bucket_rows: int = 2048,
) -> DataFrame:
    """The ``k`` largest products of each query with the vectors of other keys.

    Returns ``query_id``, ``rank`` (from 1), the partner's key as ``key``, and
    ``score``; ties go to the smaller key.  Rows with a null key, or a vector
    that is null, empty or has a null or non-finite component, take no part.
    Vectors of different dimensions don't meet.  Equal queries count once, and
    so do equal vectors of one key.  Products of integers are exact up to 2^53.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("key").isNotNull() & (F.size("vector") > 0) & finite).distinct()

    spark = vectors.sparkSession
    folder = storage.new_folder(spark, "inner-products")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    ordered = clean(vectors).withColumn("length", length).repartitionByRange(F.desc("length"), "key")
    every = storage.save_table(ordered.sortWithinPartitions(F.desc("length"), "key"), f"{folder}/vectors")
    asked = storage.save_table(clean(queries), f"{folder}/queries")
    longest = every.orderBy(F.desc("length"), "key").limit(bucket_rows).toArrow()
    parts = max(1, ceil(asked.count() / query_block))

    def search(part: int) -> DataFrame:
        own = asked.where(F.pmod(F.xxhash64("key", "vector"), F.lit(parts)) == part)
        table = own.toArrow()  # about query_block rows
        start = _blocks(table, k)
        if len(longest):
            _meet(start, longest, bucket_rows)  # a first bound for every query
        bounds = {d: block.bound for d, block in start.items()}

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = _blocks(table, k)
            for d, block in blocks.items():
                block.bound = bounds[d].copy()
            for batch in batches:
                _meet(blocks, batch, bucket_rows)
            for block in blocks.values():
                row, partner, product = block.best
                columns = [block.queries[row] + (part << 32), block.keys[row], partner, product]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "query_id", "key", "score"])

        return every.mapInArrow(find, "query long, query_id long, key long, score double")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    for part in range(parts):
        best = search(part).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.select("query_id", "rank", "key", "score").write.parquet(f"{folder}/found/block={part}")
    return spark.read.schema("query_id long, rank int, key long, score double").parquet(f"{folder}/found/block=*")
