"""Exact mining of hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are joined by a spanning tree of short edges.  A candidate's inner
product with an anchor lies within the edge's length times the candidate's
length of that with the parent anchor.  Only candidates whose interval meets a
window of wanted scores are scored themselves; their exact score then bounds
the anchor's children.  The first pass finds the positives, which set the
windows of the second.

Anchors are taken in blocks of bounded size, one after another.  Each block is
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

SLACK = 1e-9  # relative, on the safe side of rounding


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that joins all vectors: an order with parents first, and each one's parent and distance to it."""
    count = len(vectors)
    squares = (vectors * vectors).sum(1)
    order, parent, nearest, open_ = np.zeros(count, int), np.zeros(count, int), np.full(count, np.inf), np.ones(count, bool)
    node = 0
    for i in range(count):
        order[i], open_[node] = node, False
        distance = squares + squares[node] - 2 * (vectors @ vectors[node])
        closer = open_ & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], node
        node = int(np.where(open_, nearest, np.inf).argmin())
    return order, parent, np.linalg.norm(vectors - vectors[parent], axis=1)


class AnchorBlock:
    """Anchors of one dimension with windows of wanted scores, given in hundredths, and the best ``k`` in each."""

    def __init__(self, anchors: pa.Table, windows: np.ndarray, k: int, same_label: bool):
        self.keys, self.labels = anchors["key"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = np.array(anchors["vector"].to_pylist(), np.float64)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.windows, self.k, self.same_label = windows, k, same_label  # anchor, window, (least, most)
        self.order, self.parent, self.edge = spanning_tree(self.vectors)
        self.bound = windows[:, :, 0].copy()  # what a score must reach to be among the best
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))  # place of the window, key, score

    def offer(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        lower, upper = np.full((2, len(self.keys), len(keys)), -np.inf)
        upper[:] = np.inf
        places, found, scores = [self.best[0]], [self.best[1]], [self.best[2]]
        for node in self.order:
            reach = (self.edge[node] + SLACK * self.lengths[node]) * lengths
            most = self.lengths[node] * (1 + SLACK) * lengths
            low = np.maximum(lower[self.parent[node]] - reach, -most)
            high = np.minimum(upper[self.parent[node]] + reach, most)
            wanted = (100 * high >= self.bound[node][:, None]) & (100 * low <= self.windows[node, :, 1][:, None])
            fits = ((labels == self.labels[node]) == self.same_label) & (keys != self.keys[node])
            some = np.flatnonzero(wanted.any(0) & fits) if node != self.order[0] else np.arange(len(keys))
            score = vectors[some] @ self.vectors[node]
            low[some] = high[some] = score
            lower[node], upper[node] = low, high
            inside = (100 * score >= self.bound[node][:, None]) & (100 * score <= self.windows[node, :, 1][:, None]) & fits[some]
            window, at = np.nonzero(inside)
            places.append(node * self.windows.shape[1] + window), found.append(keys[some][at]), scores.append(score[at])
        place, key, score = (np.concatenate(c) for c in (places, found, scores))
        order = np.lexsort((key, -score, place))
        place, key, score = place[order], key[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        self.best = place[rank < self.k], key[rank < self.k], score[rank < self.k]
        last = rank == self.k - 1
        self.bound.reshape(-1)[place[last]] = 100 * score[last]


def _best_in_windows(
    candidates: DataFrame, anchors: pa.Table, windows: np.ndarray, k: int, same_label: bool, bucket_rows: int
) -> DataFrame:
    """The ``k`` best candidates of each window: ``place`` (anchor and window), ``key``, ``score`` and ``rank``."""
    sizes = np.asarray(pa.compute.list_value_length(anchors["vector"]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {d: np.flatnonzero(sizes == d) for d in np.unique(sizes)}
        blocks = {d: AnchorBlock(anchors.take(pa.array(rows)), windows[rows], k, same_label) for d, rows in own.items()}
        for batch in batches:
            keys, labels, vectors = batch.column("key").to_numpy(), batch.column("label").to_numpy(), batch.column("vector")
            lengths = np.asarray(pa.compute.list_value_length(vectors))
            for d, block in blocks.items():
                fitting = np.flatnonzero(lengths == d)
                for first in range(0, len(fitting), bucket_rows):
                    some = fitting[first : first + bucket_rows]
                    values = vectors.take(pa.array(some)).flatten().to_numpy().reshape(len(some), d)
                    block.offer(keys[some], labels[some], values)
        for d, block in blocks.items():
            place, key, score = block.best
            anchor, window = np.divmod(place, windows.shape[1])
            columns = [own[d][anchor] * windows.shape[1] + window, key, score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "key", "score"])

    found = candidates.mapInArrow(find, "place long, key long, score double")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    anchor_block: int = 2048,
    bucket_rows: int = 1024,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in the positive's window.

    An anchor's positives are the rows of its label with the highest inner
    products.  Negatives score from ``percent[0]`` to ``percent[1]`` per cent of
    the positive.  Ties go to the smaller key.  Returns ``anchor``, ``positive``,
    ``rank`` (from 1), ``negative``, ``positive_score`` and ``negative_score``.
    Rows with a null key or label, or a vector that is null, empty or has a null
    or non-finite component, take no part; nor do vectors of another dimension
    than the anchor's.  An anchor is never its own partner.  Equal rows count
    once.  Products of whole numbers are exact up to 2^53 / 100.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(label).isNotNull()).select(
            F.col(key).cast("long").alias("key"), F.xxhash64(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
        )
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("key").isNotNull() & (F.size("vector") > 0) & finite).distinct()

    spark = vectors.sparkSession
    folder = storage.new_folder(spark, "hard-negatives")
    every = storage.save_table(clean(vectors), f"{folder}/vectors")
    asked = storage.save_table(clean(anchors), f"{folder}/anchors")
    blocks = max(1, ceil(asked.count() / anchor_block))
    schema = "anchor long, positive long, rank int, negative long, positive_score double, negative_score double"
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("key", "vector", "label"), F.lit(blocks)) == number).toArrow()
        everything = np.tile([-np.inf, np.inf], (len(block), 1, 1))
        best = _best_in_windows(every, block, everything, positives, True, bucket_rows).toArrow()
        place, rank, score = (best[c].to_numpy() for c in ("place", "rank", "score"))
        windows = np.tile([np.inf, -np.inf], (len(block), positives, 1))
        windows[place, rank - 1] = score[:, None] * np.array(percent)
        found = _best_in_windows(every, block, windows, negatives, False, bucket_rows)
        names = pa.table(
            {
                "place": place * positives + rank - 1,
                "anchor": block["key"].take(best["place"]),
                "positive": best["key"],
                "positive_score": best["score"],
            }
        )
        known = spark.createDataFrame(names)
        rows = found.withColumnsRenamed({"key": "negative", "score": "negative_score"}).join(F.broadcast(known), "place")
        rows.select("anchor", "positive", "rank", "negative", "positive_score", "negative_score").write.parquet(f"{folder}/found/block={number}")
    return spark.read.schema(schema).parquet(f"{folder}/found/block=*")
