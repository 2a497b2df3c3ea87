"""Suffix sorting and removal of repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.repeats import remove_repeats
from sensorlake.llm.suffixes import common_prefix, sort_strings


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 2), st.text("ab", min_size=0, max_size=64)), min_size=1, max_size=40), st.sampled_from([0, 8, 48]))
def test_sorting_with_common_prefixes(rows, shallow):
    texts = [(b"a" * 30 + t.encode()).ljust(96, b"\0") for _, t in rows]
    groups = np.array([g for g, _ in rows])
    order, shared = sort_strings(np.frombuffer(b"".join(texts), np.uint8).reshape(len(rows), -1), groups, shallow)
    got = [(groups[i], texts[i]) for i in order]
    assert got == sorted(got) and sorted(order) == list(range(len(rows)))
    for i in range(1, len(order)):
        assert shared[i] == (common_prefix(got[i - 1][1], got[i][1]) if got[i - 1][0] == got[i][0] else 0)


def expected(rows, length):
    """``(kept, spans)`` of each distinct (key, text); rows come in order."""
    seen, out = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            if piece in seen:
                gone[i : i + length] = True
            seen.add(piece)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        out[key] = (bytes(np.frombuffer(data, np.uint8)[~gone]), list(zip(edges[::2], edges[1::2])))
    return out


def check(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans]) for r in remove_repeats(docs, length).collect()}
    assert found == expected(sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), length)


def test_removes_what_stood_earlier(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé ", k=pick.randint(2, 9))) for _ in range(3000)]
    make = lambda n: " ".join(pick.choices(words, k=n))
    passage, edge = make(60), make(14)
    rows = [(i, make(pick.randint(0, 80))) for i in range(40)]
    rows += [(100 + i, make(20) + passage + make(20)) for i in range(20)]
    rows += [(200 + i, make(9) + passage[i : i + 104] + make(9)) for i in range(20)]
    rows += [(300 + i, make(3) + edge[: 95 + i] + make(3)) for i in range(12)]
    rows += [(400, "ab" * 300), (401, "b" * 99), (402, "b" * 101), (403, "b" * 500 + passage), (404, passage), (405, passage)]
    rows += [(500, None), (501, ""), (None, make(5) + passage), (502, passage + passage)]
    check(spark, rows, 100)
    check(spark, rows, 40)


def test_equal_keys_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other"), (3, text[:150])], "doc_id long, text string")
    docs = docs.selectExpr("*", "0 as spans", "'x' as gram")
    found = remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "gram", "kept", "n_bytes", "spans"]
    rows = sorted((r.doc_id, len(r.text), len(r.kept)) for r in found.collect())
    assert rows == [(1, 300, 300), (1, 300, 300), (2, 300, 0), (3, 5, 5), (3, 150, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
