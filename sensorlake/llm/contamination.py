"""Documents that contain benchmark items, nearly word for word.

A window is a run of words of a document, as long as an item and placed so that
at least one shingle stands where the item has it.  Windows and items get a
64-bit SimHash of their shingles.  Fingerprints are cut into blocks: two that
differ in at most ``radius`` bits differ in at most ``radius / blocks`` bits of
some block, so an index of all block values that near finds every such pair.
The exact similarity of the shingles then decides.

Everything runs as DataFrame expressions inside Spark.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

WIDTH = 5
SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, b) ->
    bits | if(2 * size(filter(grams, g -> getbit(g, b) = 1)) > size(grams), shiftleft(1L, b), 0L))"""
OVERLAP = """aggregate(array_distinct(grams), 0, (total, g) ->
    total + least(size(filter(grams, x -> x = g)), size(filter(item_grams, x -> x = g))))"""


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingle_rows(df: DataFrame, *carried: str) -> DataFrame:
    """A row for each shingle of ``words``: ``position`` from 0 and its hash ``gram``."""
    shifted = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(WIDTH)]
    rows = df.select(*carried, F.posexplode(F.arrays_zip(*shifted)).alias("position", "shingle"))
    full = rows.where(F.col(f"shingle.w{WIDTH - 1}").isNotNull())
    return full.select(*carried, "position", F.xxhash64(*(F.col(f"shingle.w{i}") for i in range(WIDTH))).alias("gram"))


def _fingerprints(passages: DataFrame) -> DataFrame:
    """``grams`` and ``simhash`` of each distinct ``words`` and ``n_words``."""
    rows = _shingle_rows(passages.select("words", "n_words").distinct(), "words", "n_words")
    grams = rows.groupBy("words", "n_words").agg(F.collect_list("gram").alias("grams"))  # as many as an item has
    return grams.withColumn("simhash", F.expr(SIMHASH))


def _near_masks(bits: int, most: int) -> list[int]:
    """All ways to change at most ``most`` of ``bits`` bits."""
    return [sum(1 << i for i in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    threshold: float = 0.8,
    radius: int = 20,
    blocks: int = 8,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Returns ``key``, ``item``, ``similarity`` (the greatest of its windows),
    ``start`` (that window's first word, from 0) and ``n_words``.  The
    similarity is the weighted Jaccard similarity of five-word shingles, each
    weighted by how often it occurs.  At 0.8 about one pair in five thousand
    lies outside the default radius; nearer pairs hardly ever do.  Case and
    punctuation don't count.  Items of fewer than five words, and null texts, match nothing.  Null
    keys are returned like others; repeated rows give one row.  The shingles of the
    items are sent to all tasks if they are at most ``broadcast_rows``.
    """
    words = words_of(F.col(item_text).cast("string")).alias("words")
    items = benchmark.select(F.col(item).alias("item"), words).where(F.size("words") >= WIDTH).distinct()
    items = items.withColumn("n_words", F.size("words"))
    places = _shingle_rows(items, "n_words").distinct()
    places = places.withColumnRenamed("position", "offset")

    source = docs.select(F.col(key).alias("key"), words_of(F.col(text).cast("string")).alias("words"))
    ahead = F.col("position") - F.col("offset")
    if places.count() <= broadcast_rows:
        seeds = _shingle_rows(source, "key", "words").join(F.broadcast(places), "gram").select("key", "words", "n_words", ahead.alias("ahead"))
    else:  # shingles travel without their texts, which are fetched once for each document with a hit
        source = source.withColumn("document", F.struct("key", F.xxhash64("words").alias("words")))
        hits = _shingle_rows(source, "document").join(places, "gram").select("document", "n_words", ahead.alias("ahead"))
        hits = hits.groupBy("document").agg(F.collect_set(F.struct("n_words", "ahead")).alias("hits"))
        seeds = source.join(hits, "document").select("key", "words", F.inline("hits"))
    start = F.greatest(F.lit(0), F.least(F.col("ahead"), F.size("words") - F.col("n_words")))
    window = F.slice("words", start + 1, F.col("n_words")).alias("words")  # all words, if there are fewer
    windows = seeds.select("key", start.alias("start"), "n_words", window).distinct()
    checkpoint_root(docs.sparkSession)
    windows = windows.checkpoint()  # used twice below

    width = 64 // blocks
    block = F.posexplode(
        F.array(*(F.shiftrightunsigned("simhash", i * width).bitwiseAND((1 << width) - 1) for i in range(blocks)))
    ).alias("block", "value")
    texts = _fingerprints(items)
    near = F.explode(F.array(*(F.lit(m).cast("long") for m in _near_masks(width, radius // blocks))))
    index = texts.select("words", "n_words", F.col("grams").alias("item_grams"), F.col("simhash").alias("item_hash"), block)
    index = index.withColumn("mask", near).withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask")
    index = index.withColumnRenamed("words", "item_words")
    asked = _fingerprints(windows).select("words", "n_words", "grams", "simhash", block)
    within = F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_hash"))) <= radius
    pairs = asked.join(index, ["n_words", "block", "value"]).where(within)
    pairs = pairs.select("words", "n_words", "item_words", "grams", "item_grams").distinct()
    pairs = pairs.withColumn("overlap", F.expr(OVERLAP))
    similarity = F.col("overlap") / (F.size("grams") + F.size("item_grams") - F.col("overlap"))
    matches = pairs.select("words", "n_words", "item_words", similarity.alias("similarity")).where(F.col("similarity") >= threshold)

    named = matches.join(items.select("item", F.col("words").alias("item_words")), "item_words")
    found = windows.join(named.drop("item_words"), ["words", "n_words"]).groupBy("key", "item")
    best = found.agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best"))
    return best.select(
        F.col("key").alias(key),
        F.col("item").alias(item),
        "best.similarity",
        (-F.col("best.back")).alias("start"),
        "best.n_words",
    )
