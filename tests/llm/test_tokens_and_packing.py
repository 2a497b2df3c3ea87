"""Token files and packed sequences against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import storage
from sensorlake.llm.packing import pack_sequences
from sensorlake.llm.tokens import LATIN, read_token_files, text_encoder, write_token_files

ODD = [
    "", " ", "  two  spaces ", "don't we'll I'D 've", "x²½3 4²", "a_b __ c", "tab\tand\n\nlines \n end\n", "éàÜß ñandú", "漢字 かな 한국",
    "nbsp   x", "\x1c odd \x1f", "<|endoftext|> inside", "emoji 🙂🙂 !", "̀combining", "1,234.5%", "''s 's", "…—“quoted”",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


tokenizer = cache(Tokenizer.from_file)


def plain(tokenizer_file, text, end):
    ids = tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_other_vocabularies_see_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file).encode_batch(ODD, add_special_tokens=False)
    assert [ids.tolist() for ids in text_encoder(file).encode(ODD)] == [w.ids for w in whole]


def test_encoder_gives_the_ids_of_whole_texts(spark, small_dir, tokenizer_file):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()] + ODD
    whole = Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    for text, expected, found in zip(texts, whole, text_encoder(tokenizer_file).encode(texts), strict=True):
        assert found.tolist() == expected.ids, repr(text[:80])
    assert sum(bool(LATIN.fullmatch(t)) for t in texts) > len(texts) // 2


def test_token_files_hold_every_document_in_order(spark, tokenizer_file):
    rows = [(7, "seven"), (None, "no key"), (3, None), (12, ""), (3, "three again"), *((100 + i, t) for i, t in enumerate(ODD))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 as ids", "2 as shard")
    folder = storage.new_folder(spark, "test")
    write_token_files(docs, folder, tokenizer_file, end_id=2)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.key for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    assert sorted((r.key or -1, bytes(r.ids)) for r in found) == sorted((k or -1, plain(tokenizer_file, t, 2)) for k, t in rows)
    start = 0
    for r in found:
        assert (r.start, len(r.ids)) == (start, 4 * r.n_tokens)
        start += r.n_tokens


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = storage.new_folder(spark, "test")
    write_token_files(docs, folder, tokenizer_file, end_id=2)
    assert read_token_files(spark, folder).count() == 0
    assert pack_sequences(docs, tokenizer_file, end_id=1).count() == 0


@pytest.mark.parametrize("size", [2048, 64])
def test_packing_keeps_each_id_once_and_pads_nothing(spark, small_dir, tokenizer_file, size):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, "")], docs.schema)).coalesce(1)
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in pack_sequences(docs, tokenizer_file, end_id=1, size=size).collect():
        pieces[r.key].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for key, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == plain(tokenizer_file, texts[key], 1)
        assert [r.start for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
    lengths = []
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        lengths.append(sum(n for _, n in own))
    assert all(n <= size and n & (n - 1) == 0 for n in lengths)
    assert sum(n < size for n in lengths) <= 11
