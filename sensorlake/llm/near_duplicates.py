"""Classes of near-duplicate texts by weighted Jaccard similarity of word shingles.

1. BagMinHash signatures.  A shingle that occurs w times owns the points of a
   Poisson process over time and weight whose weight is below w.  The weights
   are cut into [0, 1), [1, 2), [2, 4) and so on, each with a process of its
   own, so heavy shingles cost little more than light ones.  Points fall into
   registers at random; a register keeps its earliest.  Two texts agree on a
   register with a chance equal to their weighted Jaccard similarity.
2. Banding.  Texts that agree on a whole band meet; what meets, directly or
   through others, is a family.
3. Verification.  The multiset overlap of all pairs in a family is computed
   from their shingles, block by block, and texts linked by it form a class.

All tables grow with the documents, so no join broadcasts one of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import storage
from sensorlake.operators.components import connected_components
from sensorlake.operators.joins import never_broadcast

WORD = re.compile(r"\w+")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` words in a row, case folded, and how often each occurs.

    A text with fewer words is one shingle of all it has; one without a word has none.
    """
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    total = codes[: len(codes) - size + 1].copy()
    for i in range(1, size):
        total *= GOLDEN
        total += codes[i : i + len(total)]
    total = mix(total)
    total.sort()
    first = np.flatnonzero(np.concatenate([[True], total[1:] != total[:-1]]))
    return total[first], np.diff(np.append(first, len(total)))


def bag_minhash(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """A signature of ``registers`` (a power of two) times for each bag of hashes and counts."""
    signature = np.full((len(bags), registers), np.inf)
    totals = np.array([c.sum() for _, c in bags], np.float64)
    # by this time, all registers of a bag are filled but for a few bags in a thousand
    horizon = registers * (np.log(registers) + 5) / np.maximum(totals, 1)
    todo = np.flatnonzero(totals > 0)
    while len(todo):
        owner = np.repeat(todo, [len(bags[i][0]) for i in todo])
        hashes = np.concatenate([bags[i][0] for i in todo])
        counts = np.concatenate([bags[i][1] for i in todo])
        flat, low, width = signature.reshape(-1), 0, 1
        while len(hashes):
            state = mix(hashes ^ mix(np.array([low], np.uint64)))
            time, who, most = np.zeros(len(state)), owner, counts
            while len(state):
                state = state + GOLDEN
                draw = mix(state)
                time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / width
                on = np.flatnonzero(time <= horizon[who])
                state, time, who, most = state[on], time[on], who[on], most[on]
                place = mix(draw[on] ^ GOLDEN)
                register = (place & np.uint64(registers - 1)).astype(np.int64)
                if low:
                    own = low + width * ((place >> np.uint64(11)) * 2.0**-53) < most
                    np.minimum.at(flat, (who * registers + register)[own], time[own])
                else:
                    np.minimum.at(flat, who * registers + register, time)
            low, width = low + width, max(1, low + width)
            heavy = counts > low
            hashes, counts, owner = hashes[heavy], counts[heavy], owner[heavy]
        todo = todo[np.isinf(signature[todo]).any(1)]
        horizon[todo] *= 2
    return signature


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` registers; bands never share a key but by chance."""
    bands = signature.view(np.uint64).reshape(len(signature), -1, rows)
    keys = np.broadcast_to(mix(np.arange(bands.shape[1], dtype=np.uint64) + GOLDEN), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys ^ bands[:, :, i])
    return keys.view(np.int64)


def fingerprint(bag: tuple[np.ndarray, np.ndarray]) -> bytes:
    return xxhash.xxh3_128_digest(bag[0].tobytes() + bag[1].tobytes())


def linked(items: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each multiset of a block, the first one that it is linked to, directly or through others.

    Each occurrence of a shingle is an item of its own, so the overlap of two
    multisets is the number of items that they share.
    """
    sizes = np.array([len(x) for x in items])
    owner = np.repeat(np.arange(len(items)), sizes)
    values, column = np.unique(np.concatenate(items), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    on = shared[column]
    owner, column = owner[on], number[column[on]]
    overlap = np.zeros((len(items), len(items)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        part = np.zeros((len(items), 8192), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        overlap += part @ part.T
    near = overlap.astype(np.float64) * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-9
    np.fill_diagonal(near, True)
    label = np.arange(len(items))
    while True:
        new = np.where(near, label, len(items)).min(1)
        if (new == label).all():
            return label
        label = new


def text_digest(text: str) -> Column:
    """128 bits that tell texts apart; a null text is empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``key`` and ``class_id``, the smallest key of its class, for each row of ``docs``.

    Rows with a null key belong to a class too, but never name it unless it has
    no other key.  ``find_classes`` says what a class is, and takes the settings.
    """
    signed, classes = find_classes(docs, key, text, **settings)
    smallest = classes.groupBy("label").agg(F.min("first").alias("first"))
    by_text = classes.select("fingerprint", "label").join(never_broadcast(smallest), "label").select("fingerprint", F.col("first.key").alias("class_id"))
    return signed.select("key", "fingerprint").join(never_broadcast(by_text), "fingerprint").select(F.col("key").alias(key), "class_id")


def one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One row of ``docs`` for each class: the one with the smallest key, null keys last.

    Rows are told apart by key and text, so null and repeated keys are as good
    as others.  ``find_classes`` says what a class is, and takes the settings.
    """
    _, classes = find_classes(docs, key, text, **settings)
    kept = classes.groupBy("label").agg(F.min("first").alias("first")).select("first.key", "first.digest")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).cast("long").alias("own_key"), text_digest(text).alias("own_digest"))
    same = F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_digest") == F.col("digest"))
    return rows.join(never_broadcast(kept), same, "left_semi").dropDuplicates(["own_key", "own_digest"]).select("row.*")


def fetch_texts(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with the ``text`` whose key and digest ``first`` names; repeated rows of ``source`` repeat."""
    same = source["key"].eqNullSafe(wanted["first.key"]) & (source["digest"] == wanted["first.digest"])
    return source.join(never_broadcast(wanted), same).select("text", *(wanted[c] for c in wanted.columns if c != "first"))


def find_classes(
    docs: DataFrame,
    key: str,
    text: str,
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    rows: int = 4,
    block_rows: int = 256,
    block_items: int = 4_000_000,
) -> tuple[DataFrame, DataFrame]:
    """The ``key`` and ``fingerprint`` of each row, and the class (``label``) of each fingerprint.

    Two texts are linked if the weighted Jaccard similarity of their shingles
    is at least ``threshold``; a class is all that links connect.  With the
    default bands, a pair at 0.8 is missed with a chance below one in ten
    million.  Texts without a word are copies of each other.  ``first`` is the
    key and the text's digest of the fingerprint's first row, null keys last.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "near-duplicates")
    source = docs.select(
        F.col(key).cast("long").alias("key"), text_digest(text).alias("digest"), F.col(text).cast("string").alias("text")
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def signed(keys, digests, bags):
            signature = band_keys(bag_minhash(bags, bands * rows), rows)
            columns = [
                pa.array(keys, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([fingerprint(b) for b in bags], pa.binary()),
                pa.array([int(c.sum()) for _, c in bags], pa.int64()),
                pa.array([s if len(b[0]) else [] for s, b in zip(signature, bags)], pa.list_(pa.int64())),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["key", "digest", "fingerprint", "items", "bands"])

        for batch in batches:
            keys, digests, bags, held = [], [], [], 0
            for name, digest, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                keys.append(name)
                digests.append(digest)
                bags.append(shingles(value.as_py(), width))
                held += len(bags[-1][0])
                if held > 500_000:
                    yield signed(keys, digests, bags)
                    keys, digests, bags, held = [], [], [], 0
            if keys:
                yield signed(keys, digests, bags)

    signed = storage.save_table(
        source.mapInArrow(sign, "key long, digest binary, fingerprint binary, items long, bands array<long>"), f"{folder}/signatures"
    )
    # equal multisets are one text from here on
    distinct = signed.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")).alias("first"), F.first("items").alias("items"), F.first("bands").alias("bands")
    )
    texts = storage.save_table(distinct.withColumn("node", F.monotonically_increasing_id()), f"{folder}/texts")

    # texts that meet in a band, each linked to the first of them
    entries = texts.select("node", F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("node").alias("dst"), F.max("node").alias("last")).where("dst < last")
    meetings = entries.join(never_broadcast(hubs), "band").where("node > dst").select(F.col("node").alias("src"), "dst").distinct()
    meetings = storage.save_table(meetings, f"{folder}/meetings")
    nodes = meetings.select(F.col("src").alias("node")).union(meetings.select("dst"))
    families = connected_components(nodes, meetings)

    # every family in parts of bounded size, and every pair of parts a block
    members = never_broadcast(families).join(texts.drop("bands"), "node")
    parts = F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("items") / block_items))
    placed = members.join(never_broadcast(members.groupBy("label").agg(parts.alias("parts"))), "label").select(
        "first", "node", "label", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part")
    )

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()  # a row given several times is one text
        for batch in batches:
            own, found = [], []
            for i, (node, value) in enumerate(zip(batch.column("node").to_pylist(), batch.column("text"))):
                if node in met:
                    continue
                met.add(node)
                own.append(i)
                hashes, counts = shingles(value.as_py(), width)
                copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                found.append(mix(np.repeat(hashes, counts) + copy.astype(np.uint64) * GOLDEN).tobytes())
            columns = [batch.column(c).take(pa.array(own, pa.int64())) for c in ("node", "label", "parts", "part")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=["node", "label", "parts", "part", "items"])

    spelled = fetch_texts(source, placed).mapInArrow(spell_out, "node long, label long, parts long, part long, items binary")
    blocks = (
        spelled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "items", "label", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
        .repartition("label", "a", "b")
        .sortWithinPartitions("label", "a", "b", "node")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, items = None, [], []

        def links():
            label = linked(items, threshold)
            own = np.array(nodes, np.int64)
            on = label != np.arange(len(own))
            return pa.RecordBatch.from_arrays([pa.array(own[on]), pa.array(own[label[on]])], names=["src", "dst"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("label", "a", "b", "node")))
            for (*now, node), value in zip(keys, batch.column("items")):
                if now != block:
                    if len(nodes) > 1:
                        yield links()
                    block, nodes, items = now, [], []
                if nodes and nodes[-1] == node:  # the same text from another task
                    continue
                nodes.append(node)
                items.append(np.frombuffer(value.as_py(), np.uint64))
        if len(nodes) > 1:
            yield links()

    links = storage.save_table(blocks.mapInArrow(verify, "src long, dst long"), f"{folder}/links")
    ends = links.select(F.col("src").alias("node")).union(links.select("dst"))
    classes = connected_components(ends, links)
    named = texts.select("fingerprint", "first", "node").join(never_broadcast(classes), "node", "left")
    return signed.select("key", "fingerprint"), named.select("fingerprint", "first", F.coalesce("label", "node").alias("label"))
