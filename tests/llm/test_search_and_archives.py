"""Exact inner-product search against brute force, and archives as a round trip."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm import storage
from sensorlake.llm.archives import read_archives, write_archives
from sensorlake.llm.top_products import top_inner_products


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_top_products_equal_brute_force(spark, spread):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 8))
    matrix = centres[draw.integers(0, 12, 900)] + 0.1 * draw.normal(size=(900, 8))
    matrix = np.floor(64 * matrix / np.linalg.norm(matrix, axis=1)[:, None] * np.exp(spread * draw.normal(size=(900, 1))))
    matrix[-40:] = matrix[:40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(2000, None), (None, [1.0] * 8), (2001, []), (2002, [1.0, None]), (2003, [float("nan")] * 8), (2004, [1.0, 2.0]), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=5, query_block=20, bucket_rows=64)
    expected = []
    for q in range(0, 900, 20):
        products = matrix @ matrix[q]
        best = sorted((-products[i], i) for i in range(900) if i != q)[:5]
        expected += [(q, n + 1, i, -p) for n, (p, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_top_products_with_several_stored_files_in_one_partition(spark):
    draw = np.random.default_rng(3)
    short = draw.integers(-(2**20), 2**20, (600, 8))  # many different values, so these make the largest files, which are read first
    long = 2**22 * draw.integers(-1, 2, (600, 8))
    matrix = np.concatenate([short, long]).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.minPartitionNum": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=5, bucket_rows=64).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    expected = []
    for q in range(0, 1200, 20):
        products = matrix @ matrix[q]
        best = sorted((-products[i], i) for i in range(1200) if i != q)[:5]
        expected += [(q, n + 1, i, -p) for n, (p, i) in enumerate(best)]
    missing = set(expected) - set(map(tuple, found))
    assert not missing, f"{len(missing)} of {len(expected)} partners missing"
    assert len(found) == len(expected)


def test_archives_return_every_page(spark):
    long = "<p>é" * 60
    rows = [(i, f"http://a/{i}", f"<html>page {i % 40} " + "text " * (i % 40)) for i in range(200)]
    rows += [(900, None, None), (901, "a b\r\nc", ""), (905, "u", long), (903, "u", long), (None, "u", long), (None, "v", "x" * 200)]
    rows += [(907, "w", "y" * 150)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).selectExpr("*", "1 as digest", "2 as first")
    folder = storage.new_folder(spark, "test")
    write_archives(pages, folder, sample_bytes=5000)
    found = read_archives(spark, folder).collect()
    assert len(found) == len(rows)
    firsts = {}
    for key, _, html in rows:
        if key is not None and len((html or "").encode()) >= 100:
            firsts[html] = min(key, firsts.get(html, key))
    texts = {(k, u): h or "" for k, u, h in rows}
    for r in found:
        html = texts[r.key, {"a%20b%0D%0Ac": "a b\r\nc"}.get(r.url, r.url)]
        first = firsts.get(html)
        revisit = first is not None and first != r.key
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))
        assert r.payload_bytes == len(html.encode()) and (revisit or bytes(r.payload) == html.encode())
    empty = storage.new_folder(spark, "test")
    write_archives(pages.limit(0), empty)
    assert read_archives(spark, empty).count() == 0
