"""Near-duplicate classes against all pairs, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm.near_duplicates import bag_minhash, fetch_texts, near_duplicate_classes, one_of_each_class, text_digest


def test_signatures_estimate_weighted_jaccard_similarity():
    draw = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        hashes = np.sort(draw.integers(0, 2**63, 40).astype(np.uint64))
        a, b = draw.integers(1, 12, 40), draw.integers(1, 12, 40)
        one, two = bag_minhash([(hashes, a), (hashes[5:], b[5:])], 128)
        b[:5] = 0
        errors.append((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.06


def brute_force(rows, threshold=0.8):
    bags = []
    for _, text in rows:
        words = (text or "").lower().split()
        n = min(5, len(words))
        bags.append(Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if words else Counter())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared, total = sum((bags[i] & bags[j]).values()), sum((bags[i] | bags[j]).values())
            if not total or shared / total >= threshold:
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    smallest = {}
    for (key, _), x in zip(rows, label):
        smallest[x] = min(smallest.get(x, key), key)
    return {key: smallest[x] for (key, _), x in zip(rows, label)}


def test_classes_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(2000)]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(1, 120)))) for i in range(40)]
    for base in range(0, 12):
        for copy in range(12):
            own = rows[base][1].split()
            for _ in range(pick.randint(0, max(1, len(own) // 25))):
                own[pick.randrange(len(own))] = pick.choice(words)
            rows.append((100 + base * 20 + copy, " ".join(own)))
    rows += [(900, None), (901, ""), (902, "Ab cd"), (903, "ab CD"), (904, "ab"), (905, "x " * 400), (906, "x " * 420), (907, "x " * 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).selectExpr("*", "1 as label", "2 as node")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs, block_rows=8).collect()}
    assert found == brute_force(rows)


def test_odd_keys_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, "else"), (None, "alone")], "doc_id long, text string")
    found = near_duplicate_classes(docs).collect()
    assert Counter((r.doc_id, r.class_id) for r in found) == Counter({(None, 5): 1, (5, 5): 3, (None, None): 1})
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_texts_without_a_key_are_fetched_once_each(spark):
    rows = [(None, f"text {i}") for i in range(200)] + [(1, f"text {i}") for i in range(200)]
    source = spark.createDataFrame(rows, "key long, text string").withColumn("digest", text_digest("text"))
    wanted = source.selectExpr("struct(key, digest) as first", "text as expected")
    found = fetch_texts(source, wanted).collect()
    assert len(found) == 400 and all(r.text == r.expected for r in found)


@pytest.fixture
def no_broadcasts(spark):
    """Any table that the driver would broadcast is too large."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


# made-up texts: three copies of one, with a word more in the third, and another
COPIES = [(1, "a b c d e f g h i j k l m n o p q r s t u v w x y z"), (2, "z y x"), (3, "a b c d e f g h i j k l m n o p q r s t u v w x y z")]
COPIES += [(4, "a b c d e f g h i j k l m n o p q r s t u v w x y z more")]


def test_one_of_each_class_is_found_without_a_broadcast(spark, no_broadcasts):
    kept = one_of_each_class(spark.createDataFrame(COPIES, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_classes_are_found_without_a_broadcast(spark, no_broadcasts):
    classes = near_duplicate_classes(spark.createDataFrame(COPIES, "doc_id long, text string"))
    assert sorted(map(tuple, classes.collect())) == [(1, 1), (2, 2), (3, 1), (4, 1)]
