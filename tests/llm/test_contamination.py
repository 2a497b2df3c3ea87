"""Benchmark items found in documents against all windows, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from sensorlake.llm.contamination import contaminated_documents


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(docs, items):
    found = {}
    for key, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item, item_text in items:
            own = re.findall(r"[^\W_]+", (item_text or "").lower())
            b = shingles(own)
            for i in range(max(1, len(words) - len(own) + 1)):
                a = shingles(words[i : i + len(own)])
                if b and a and (s := sum((a & b).values()) / sum((a | b).values())) >= 0.8:
                    found[key, item] = max(s, found.get((key, item), 0))
    return found


def test_finds_what_all_windows_find(spark):
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(1, 6))) for _ in range(800)]
    make = lambda n: pick.choices(words, k=n)
    items = [(i, " ".join(make(pick.randint(5, 90)))) for i in range(30)] + [(90, None), (91, "too short"), (92, "la " * 30)]
    docs = [(i, " ".join(make(pick.randint(0, 200)))) for i in range(60)]
    for i in range(60):
        own = items[pick.randrange(30)][1].split()
        for _ in range(pick.choice([0, 0, 1, 1, 2])):
            at = pick.randrange(len(own))
            own[at : at + pick.randint(0, 1)] = make(pick.randint(0, 2))
        docs.append((100 + i, ", ".join([*make(pick.randint(0, 9)), *own, *make(pick.randint(0, 9))]).upper()))
    docs += [(500, None), (501, ""), (502, "la " * 29), (503, "la " * 300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as words", "2 as gram")
    expected = {k: round(v, 9) for k, v in brute_force(docs, items).items()}
    for rows in (1_000_000, 10):  # shingles sent to all tasks, and joined
        found = contaminated_documents(frame, spark.createDataFrame(items, "item_id long, text string"), broadcast_rows=rows).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected


def test_odd_keys_and_empty_tables(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, text), (1, text), (None, text)], "item_id long, text string")
    assert sorted(str((r.doc_id, r.item_id)) for r in contaminated_documents(docs, items).collect()) == [
        "(5, 1)", "(5, None)", "(None, 1)", "(None, None)",
    ]
    assert contaminated_documents(docs, items, broadcast_rows=0).count() == 4
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert contaminated_documents(docs, items.limit(0)).count() == 0
