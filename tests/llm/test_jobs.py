"""The columns that the jobs derive from their operators, computed anew from rows made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256
from math import floor, inf, nan
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import jobs

PASSAGE = "".join(f"{i} green boats, " for i in range(10, 20))
TEXTS = {
    4: "plain words é",
    2: None,
    9: f"before {PASSAGE}after",
    11: f"{PASSAGE}and then é {PASSAGE}",
    7: "",
    15: "a long text of its own " + " ".join(str(i * i) for i in range(3000)),
}


@pytest.fixture(scope="module")
def documents_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def token_ids(end: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for k, t in TEXTS.items()}


def test_token_files(spark, documents_dir):
    expected, start = {}, 0
    for key, ids in sorted(token_ids(end=2).items()):
        expected[key] = (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    found = jobs.document_token_files(spark, documents_dir).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_packed_sequences(spark, documents_dir):
    ids, covered, filled = token_ids(end=1), defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, documents_dir).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        covered[r.doc_id].append((r.start, r.length))
        filled[r.sequence_id].append((r.offset, r.length))
    assert covered.keys() == ids.keys()
    for pieces, size in [*((covered[k], len(ids[k])) for k in ids), *((p, None) for p in filled.values())]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == size if size else end <= 2048


def test_repeated_passages(spark, documents_dir):
    seen, expected = set(), {}
    for key, text in sorted(TEXTS.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), sum(gone), spans, sha256(kept).hexdigest())
    assert expected[11][2] == 2
    found = jobs.repeated_passages(spark, documents_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_nearest_embeddings(spark, tmp_path):
    values = np.random.default_rng(3).normal(size=(250, 6)).astype("float32")
    rows = {i: [float(x) for x in v] for i, v in enumerate(values)}
    rows |= {30: rows[31], 200: [nan] * 6, 41: [inf] + [0.0] * 5, 42: None, 43: [None] + [9.0] * 5}
    spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [floor(1024 * x) for x in v] for i, v in rows.items() if i not in (200, 41, 42, 43)}
    expected = set()
    for query in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected |= {(query, n + 1, i, -score) for n, (score, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in jobs.nearest_embeddings(spark, str(tmp_path)).collect()} == expected


def test_pages(spark, tmp_path):
    long = "<p>é" * 60
    rows = [(5, "http://shop.NET/es/1?q", long), (3, "http://a.com/x", long), (8, None, None), (9, "b.org", "short"), (10, "x://c.org/", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    digest = lambda html: (len((html or "").encode()), sha256((html or "").encode()).hexdigest())
    archived = {r.page_id: tuple(r)[1:] for r in jobs.page_archives(spark, str(tmp_path)).collect()}
    assert archived == {k: (*digest(html), *(("revisit", 3) if k == 5 else ("response", None))) for k, _, html in rows}
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_url_verdicts(spark, str(tmp_path)).collect()}
    assert judged[5] == ("shop.net", "/es/1", "net/es/", "block")
    assert judged[3] == ("a.com", "/x", "com/", "allow")
    assert {judged[k][:3] for k in (8, 9)} == {("", "", None)} and judged[10][:3] == ("c.org", "/", None)
    assert {v[3] for v in judged.values()} <= {"allow", "block"}
