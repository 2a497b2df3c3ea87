"""Spelling variants: words of a corpus that differ from a more frequent one by a single letter.

1. Words are counted over all texts.
2. Two words that are one edit apart share their first or their second half, so
   words meet only in groups of equal halves.  Small groups share a task's
   index, large ones are dealt over several.
3. An index holds, for each position and letter, the set of its words with that
   letter there, one bit a word.  For many words at once, letter by letter, it
   tracks the sets that agree so far and those with one letter replaced, left
   out or added, whose later letters stand at shifted positions.
4. Each word's most frequent neighbour is its form, if that is clearly more
   frequent; following forms leads to its root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import storage

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASKED = 256  # words looked up at once


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: the runs of Latin letters in all texts, with A to Z in lower case."""
    lower = F.translate(F.col(text).cast("string"), CAPITALS, SMALL)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def one_edit_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of different words that one inserted, deleted or replaced letter turns into each other."""
    sizes = np.array([len(w) for w in words])
    letters, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    longest, absent = int(sizes.max()), len(letters)
    table = np.full((len(words), longest + 3), absent)  # letters by word and position
    table[np.arange(longest + 3) < sizes[:, None]] = codes
    width = -(-len(words) // 64) * 64

    def bits(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), width), bool)
        padded[:, : rows.shape[1]] = rows
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def index(position: int) -> np.ndarray:
        """The words with each letter at this position; none has the letter that stands for an end."""
        return bits(np.arange(absent + 1)[:, None] == np.where(table[:, position] == absent, -1, table[:, position]))

    of_size = {n: bits((sizes == n)[None]) for n in range(int(sizes.min()) - 1, longest + 2)}
    left, right = [], []
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        chunks = [own[i : i + ASKED] for i in range(0, len(own), ASKED)]
        none = lambda: [np.zeros((len(c), width // 64), np.uint64) for c in chunks]
        same, replaced, shorter, longer = [~x for x in none()], none(), none(), none()
        before, here, after = None, index(0), index(1)
        for position in range(size):
            for i, chunk in enumerate(chunks):
                letter = table[chunk, position]
                fits = here[letter]
                longer[i] = (longer[i] | same[i]) & after[letter]
                shorter[i] = same[i] if before is None else (shorter[i] & before[letter]) | same[i]
                replaced[i] = (replaced[i] & fits) | (same[i] & ~fits)
                same[i] = same[i] & fits
            before, here, after = here, after, index(position + 2)
        for i, chunk in enumerate(chunks):
            near = replaced[i] & of_size[size] | shorter[i] & of_size[size - 1] | (longer[i] | same[i]) & of_size[size + 1]
            row, word = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
            left.append(chunk[row]), right.append(word)
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame, index_words: int = 8192) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs one edit apart among different words with their ``n``.

    An index holds about ``index_words`` words.
    """
    size = F.char_length("word")

    def halves(shorter: int) -> list:
        """Of a pair whose shorter word has this length, both start or both end alike."""
        length = size - shorter
        half = F.floor(length / 2).cast("int")
        ends = F.substring("word", F.lit(1), half), F.substring("word", size - (length - half) + 1, length - half)
        return [F.struct(length.alias("length"), F.lit(i).alias("side"), end.alias("half")) for i, end in enumerate(ends)]

    keyed = words.select("word", "n", F.explode(F.array(*halves(0), *halves(1))).alias("key"))
    groups = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    groups = groups.withColumn("parts", F.ceil(F.col("members") / index_words).cast("int"))
    by_length = groups.groupBy(F.col("key.length").alias("length")).agg(F.sum(F.col("members") * F.col("parts")).alias("rows"))
    groups = groups.join(by_length, F.col("key.length") == F.col("length")).select(
        "key", "parts", F.ceil(F.col("rows") / index_words).alias("slots")
    )
    # words of a large group meet by pairs of its parts
    part, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    meeting = (
        keyed.join(groups, "key")
        .select("word", "n", "key", "parts", "slots", part.alias("part"), other)
        .withColumn("pair", F.struct(F.least("part", "other"), F.greatest("part", "other")))
        .select("word", "n", F.col("key.length").alias("length"), F.pmod(F.xxhash64("key", "pair"), F.col("slots")).alias("slot"))
        .distinct()
    )

    def find(table: pa.Table) -> pa.Table:
        left, right = one_edit_apart(table["word"].to_pylist())
        return pa.table({"word": table["word"].take(left), "near": table["word"].take(right), "near_n": table["n"].take(right)})

    return meeting.groupBy("length", "slot").applyInArrow(find, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every word with ``min_letters`` letters that occurs ``min_count`` times, and the more frequent word it may stand for.

    ``form`` is the most frequent word one edit away (ties: the first in code
    point order), if it occurs at least ``times`` (2 or more) as often.  ``root``
    is where following the forms ends, the word itself if it has none.  ``n``,
    ``form_n`` and ``n_near`` count the word, its form and the words one edit
    away.  Null and empty texts have no words; each row of ``docs`` counts.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    folder = storage.new_folder(docs.sparkSession, "spellings")
    frequent = (F.col("n") >= min_count) & (F.char_length("word") >= min_letters)
    words = storage.save_table(count_words(docs, text).where(frequent), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("chosen", -F.col("best.less") >= times * F.col("n"))
    found = storage.save_table(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("chosen"), F.col("best.near")).alias("form"),
            F.when(F.col("chosen"), -F.col("best.less")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    # n doubles with each step, so a chain has under 64 steps, and each round doubles how far a word sees
    def further(roots: DataFrame, number: int) -> DataFrame:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        return storage.save_table(moved, f"{folder}/roots-{number}")

    roots = reduce(further, range(6), found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
