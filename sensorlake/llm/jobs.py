"""The operators of this package applied to the tables of a folder.

Every job is a function of ``(spark, tables_dir)``.  ``documents`` holds texts
with ``doc_id``, ``lang`` and ``source``; ``pages`` web pages with ``url`` and
``html``; ``embeddings`` vectors; ``benchmark`` the items that training texts
must not contain; ``labels`` ratings of some documents.  The tokenizer's folder
comes from the environment variable ``TOKENIZER_DIR`` unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import storage
from sensorlake.llm.archives import read_archives, write_archives
from sensorlake.llm.contamination import contaminated_documents
from sensorlake.llm.languages import held_out, learn_profiles, predict_language
from sensorlake.llm.near_duplicates import near_duplicate_classes
from sensorlake.llm.packing import pack_sequences
from sensorlake.llm.quality import fit_ordinal_model, grade_texts, rated_texts
from sensorlake.llm.repeats import remove_repeats
from sensorlake.llm.tokens import read_token_files, write_token_files
from sensorlake.llm.top_products import top_inner_products
from sensorlake.llm.urls import Rule, fit_url_model, host_of, judge_urls, match_rule, path_of
from sensorlake.llm.word_windows import remove_repeated_windows

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    folder = storage.new_folder(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_file(tokenizer_dir), end_id=2)
    found = read_token_files(spark, folder)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes that occurred before."""
    found = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of up to 2048 tokens."""
    pieces = pack_sequences(_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir), end_id=1)
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    profiles = learn_profiles(docs.where("not held_out"))
    found = predict_language(docs, profiles, carried=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector, in units of 1/1024 per component."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, tables_dir, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    found = top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("key").alias("vec_id"), F.col("score").cast("long").alias("score"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page's address; the model learns from addresses that a rule decides."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    ruled = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = ruled.withColumn("fits", match_rule(F.col("host"), F.col("path"), URL_RULES))
    model = fit_url_model(ruled.select("host", "path", (F.col("fits.verdict") == "block").alias("blocked")))
    return judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "block_probability")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and return what the archives hold of each."""
    folder = storage.new_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document (0 toxic, 1 poor, 2 good), and whether it is likely good."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = rated_texts(docs, _table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade")))
    found = grade_texts(docs, fit_ordinal_model(rated), at_least=2, carried=["doc_id"])
    return found.withColumn("selected", F.col("tail_probability") >= 0.5)


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without runs of 13 words that a document with a smaller id holds."""
    found = remove_repeated_windows(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
