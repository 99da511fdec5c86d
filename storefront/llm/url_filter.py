"""Allow or block URLs by rule, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to unseen hosts. Classification requires no shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from storefront.llm.batches import score_column
from storefront.llm.hashing import RollingHash, mix_bits
from storefront.llm.optimize import minimize, sigmoid

MAX_TRAINING_URLS = 20_000

_NGRAM_LENGTHS = (3, 4, 5)
# Host and path share hash buckets, so a weight learned from one also applies to the other.
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_REGULARIZATION = 0.1
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        host_matches = concat(lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)


class UrlModel(NamedTuple):
    """A fitted URL classifier. A URL with no known n-grams gets the ``prior`` log odds."""

    weights: np.ndarray
    prior: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL with this host and path should be blocked."""
        return score_column(concat(host, path), self._probabilities)

    def _probabilities(self, addresses: list[str]) -> np.ndarray:
        return sigmoid(_NgramMatrix(addresses).times(self.weights) + self.prior)


def extract_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding any query or fragment.

    The host is ASCII-lowercased. Both are empty if the URL is null or contains no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def fit_url_model(
    labelled_urls: DataFrame, max_urls: int = MAX_TRAINING_URLS
) -> UrlModel:
    """Fit a classifier on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Trains on at most ``max_urls`` distinct rows, sampled by hash. Rows with a null URL or label are
    skipped. With no training examples, every probability is 0.5.
    """
    address = concat(*extract_host_and_path()).alias("address")
    label = col("blocked").cast("double")
    examples = (
        labelled_urls.dropna(subset=["url", "blocked"])
        .select(address, label)
        .distinct()
    )
    sample = examples.orderBy(xxhash64("address", "blocked")).limit(max_urls).toArrow()
    features = _NgramMatrix(sample["address"].to_pylist())
    labels = sample["blocked"].to_numpy()
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights) + prior
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + _REGULARIZATION / 2 * weights @ weights
        )
        return (
            loss,
            features.weighted_sum(sigmoid(logits) - labels) + _REGULARIZATION * weights,
        )

    return UrlModel(minimize(objective, _NUM_BUCKETS).astype(np.float32), prior)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The matching rule with the longest combined host and path takes precedence, and ties resolve to
    ``block``. If no rule matches, a URL is blocked when its probability exceeds ``threshold``. Null
    or malformed URLs are treated as an empty host and path, and long URLs are not truncated. All
    rows and other columns are preserved; existing columns with these five names are overwritten.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            rule.fits(host, path), array(lit(rule.host + rule.path), lit(rule.verdict))
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns(dict(zip(("host", "path"), extract_host_and_path())))
        .withColumns(
            {
                "rule": best_match[0],
                "block_probability": model.block_probability(host, path),
            }
        )
        .withColumn("verdict", coalesce(best_match[1], model_verdict))
    )


class _NgramMatrix:
    """Sparse n-gram feature matrix with one row per address (host followed by path)."""

    def __init__(self, addresses: list[str]):
        self._size = len(addresses)
        parts = [address.lower().partition("/") for address in addresses]
        host_features = _hash_ngrams([f".{host}/" for host, _, _ in parts])
        path_features = _hash_ngrams([f"/{path}/" for _, _, path in parts])
        self._rows, self._buckets, self._values = map(
            np.concatenate, zip(host_features, path_features)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self._rows, weights[self._buckets] * self._values, self._size
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the feature rows, ``X.T @ row_weights``."""
        return np.bincount(
            self._buckets, row_weights[self._rows] * self._values, _NUM_BUCKETS
        )


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return each n-gram's text index, hash bucket and length-normalized feature value."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.array([len(text) for text in texts], np.int64)
    )
    hashes = RollingHash(mix_bits(code_points + 1))
    rows = []
    buckets = []
    for length in _NGRAM_LENGTHS:
        ngrams = hashes.runs(length)
        end_text_indices = text_indices[length - 1 :]
        is_within_text = text_indices[: len(ngrams)] == end_text_indices
        rows.append(end_text_indices[is_within_text])
        buckets.append(ngrams[is_within_text] >> (64 - _BUCKET_BITS))
    rows = np.concatenate(rows)
    buckets = np.concatenate(buckets).astype(np.int64)
    return rows, buckets, np.bincount(rows)[rows] ** -0.5
