"""Allow or block web addresses: by rules for hosts and paths, and else by a learned model.

The model is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A to Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), LETTERS.upper(), LETTERS)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or null.  Of rules as long, the first by name."""
    fitting = None
    for r in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fitting is None else fitting


def hashed_ngrams(host: str, path: str, buckets: int, sizes: Sequence[int] = (2, 3, 4)) -> np.ndarray:
    """Distinct buckets of the n-grams of host and path; the two never share an n-gram."""
    grams = {
        f"{part}{padded[i : i + n]}"
        for part, padded in (("h", f"^{host}$"), ("p", f"^{path}$"))
        for n in sizes
        for i in range(len(padded) - n + 1)
    }
    return np.unique(np.fromiter((crc32(g.encode()) % buckets for g in grams), np.int64, len(grams)))


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_probability(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        size = len(self.weights)
        found = [hashed_ngrams(h, p, size) for h, p in zip(hosts, paths)]
        return 1 / (1 + np.exp(-np.array([self.weights[g].sum() / np.sqrt(len(g)) for g in found]) - self.bias))


def fit_url_model(
    labelled: DataFrame, max_rows: int = 5000, buckets: int = 1 << 16, epochs: int = 200, penalty: float = 1e-4
) -> UrlModel:
    """Fit on a table ``(host, path, blocked)``, or on ``max_rows`` of its distinct rows chosen by their hash.

    Rows with a null are left out.  Without any row every address has
    probability 1/2, with one class only, nearly that class's.
    """
    rows = labelled.select("host", "path", "blocked").dropna().distinct()
    sample = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_rows).toPandas()
    grams = [hashed_ngrams(h, p, buckets) for h, p in zip(sample.host, sample.path)]
    weights, bias = np.zeros(buckets), 0.0
    if not grams:
        return UrlModel(weights, bias)
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    column = np.concatenate(grams)
    value = np.repeat([1 / np.sqrt(len(g)) for g in grams], [len(g) for g in grams])
    target = sample.blocked.to_numpy(np.float64)
    squares, bias_square = np.full(buckets, 1e-8), 1e-8
    for _ in range(epochs):  # full-batch AdaGrad
        score = np.bincount(row, weights[column] * value, len(grams)) + bias
        error = (1 / (1 + np.exp(-score)) - target) / len(grams)
        slope = np.bincount(column, error[row] * value, buckets) + penalty * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_square)
    return UrlModel(weights, bias)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url: str = "url") -> DataFrame:
    """``pages`` without its other columns of these names, plus ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_probability``.

    The verdict is the longest fitting rule's, and the model's where none fits.
    A null address, or one without ``://``, has an empty host and path.
    """

    def probability(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series(model.block_probability(hosts, paths), dtype="float64")

    score = F.pandas_udf(probability, "double")
    added = ["host", "path", "rule", "verdict", "block_probability"]
    address = pages[url].cast("string")
    kept = pages.select(
        *(c for c in pages.columns if c.lower() not in added), host_of(address).alias("host"), path_of(address).alias("path")
    )
    found = kept.withColumn("fits", match_rule(F.col("host"), F.col("path"), rules))
    scored = found.withColumn("block_probability", score("host", "path"))
    learned = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    verdict = F.coalesce("fits.verdict", learned)
    return scored.select(*kept.columns, F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "block_probability")
