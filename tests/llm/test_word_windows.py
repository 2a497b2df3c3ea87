"""Removal of repeated runs of words against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

from sensorlake.llm import jobs
from sensorlake.llm.word_windows import remove_repeated_windows


def expected(rows, size):
    """``(kept, n_words, spans)`` by key and text."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = lambda key: (key is not None, key)
    first = {}
    for (key, _), found in zip(rows, words):
        for i in range(len(found) - size + 1):
            window = tuple(found[i : i + size])
            first[window] = min(first.get(window, key), key, key=order)
    out = {}
    for (key, text), found in zip(rows, words):
        gone = [False] * len(found)
        for i in range(len(found) - size + 1):
            if order(first[tuple(found[i : i + size])]) < order(key):
                gone[i : i + size] = [True] * size
        edges = [i for i in range(len(found) + 1) if (i > 0 and gone[i - 1]) != (i < len(found) and gone[i])]
        kept = " ".join(w for w, g in zip(found, gone) if not g)
        out[key, text] = kept, len(found), list(zip(edges[::2], edges[1::2]))
    return out


def check(spark, rows, size=13):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeated_windows(docs, size).collect()
    assert {(r.doc_id, r.text): (r.kept, r.n_words, [tuple(s) for s in r.spans]) for r in found} == expected(rows, size)
    assert len(found) == len(rows)
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in found)


def test_removes_words_of_earlier_documents(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcé", k=pick.randint(1, 6))) for _ in range(900)]
    make = lambda n: pick.choice([" ", "\t", " \n "]).join(pick.choices(words, k=n))
    passage, edge = make(40), make(16)
    rows = [(i, make(pick.randint(0, 60))) for i in range(60)]
    rows += [(100 + i, f"{make(9)} {passage} {make(9)}") for i in range(20)]
    rows += [(200 + i, f"{make(3)} {' '.join(edge.split()[: 10 + i])} {make(3)}") for i in range(6)]
    rows += [(300, "a " * 400), (301, "a " * 30), (302, "a " * 12), (303, f"{passage} {passage}"), (-5, f" {passage}")]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "x y \x1c z\x1d" * 9), (404, "x y \x1c z\x1d" * 9)]
    rows += [(None, f"{make(5)} {passage}"), (None, passage), (500, make(60_000)), (501, make(10) + " " + passage)]
    check(spark, rows)
    check(spark, rows, size=5)


def test_equal_keys_clashing_names_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " end"), (2, "new " + text)], "doc_id long, text string")
    docs = docs.selectExpr("*", "0 as spans", "'x' as hashes", "1 as bucket")
    found = remove_repeated_windows(docs)
    assert found.columns == ["doc_id", "text", "hashes", "bucket", "kept", "n_words", "n_removed", "spans"]
    assert sorted((r.doc_id, r.n_words, r.kept == r.text) for r in found.collect() if r.doc_id == 1) == [
        (1, 30, True),
        (1, 30, True),
        (1, 31, True),
    ]
    assert [r.kept for r in found.where("doc_id = 2").collect()] == ["new"]
    assert remove_repeated_windows(docs.limit(0)).count() == 0


def test_digests_of_what_is_kept(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(13))
    spark.createDataFrame([(1, text), (2, f"so\t{text}\nit goes")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_word_windows(spark, str(tmp_path)).collect()}
    from hashlib import sha256

    assert rows == {1: (13, 0, sha256(text.encode()).hexdigest()), 2: (16, 13, sha256(b"so it goes").hexdigest())}
