"""Spelling variants against brute force, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.spellings import near_words, one_edit_apart, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


@settings(deadline=None, max_examples=150)
@given(st.sets(st.text("abÿ", min_size=1, max_size=7), min_size=1, max_size=90))
def test_index_finds_all_pairs(words):
    words = sorted(words)
    left, right = one_edit_apart(words)
    found = list(zip(left.tolist(), right.tolist()))
    assert sorted(found) == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)]


def expected(texts, min_letters=5, min_count=3):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in links.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(links[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("abceÉé", k=pick.randint(3, 9))) for _ in range(150)]
    typo = lambda w: w[: (i := pick.randrange(len(w)))] + pick.choice(["", "x", w[i] + "b"]) + w[i + 1 :]
    chain = ["mmmmmmm" + "n" * i for i in range(9)]
    texts = [pick.choice([" ", "-", "1"]).join(pick.choice([str, typo, str.upper])(w) for w in pick.choices(words, k=80)) for _ in range(200)]
    texts += [" ".join(c for i, c in enumerate(chain) for _ in range(3 << i))]
    texts += [None, "", "1 2", "long" * 3000, "long" * 3000, "long" * 2999 + "lonG long", "long" * 3000, ("long" * 3000)[1:] + " " + texts[0]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts)
    assert max(len(w[0]) for w in found) == 12000
    assert ("mmmmmmm", "mmmmmmmn", chain[-1], 3, 1, 6) in found
    assert spelling_variants(docs.limit(0)).count() == 0


def test_large_groups_are_dealt_over_several_indexes(spark):
    words = sorted({"same" + "".join(random.Random(i).choices("abcd", k=4)) for i in range(200)})
    counted = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = [(r.word, r.near) for r in near_words(counted, index_words=10).collect()]
    assert sorted(found) == [(a, b) for a in words for b in words if near(a, b)]
