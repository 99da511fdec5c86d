"""Score document quality with a line-level conditional random field (CRF).

Each line is classified as good or bad from its own features and its neighbors' features and labels.
A document's score is the expected fraction of its bytes that are in good lines: the mean of the
forward-backward marginals, weighted by line length.

Training lines inherit their document's label. Two of every three training documents are
concatenated into one sequence, so the model also sees label changes and learns their transition
scores. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from storefront.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
    score_column,
)
from storefront.llm.corpus import text_bytes
from storefront.llm.crf import fit, forward_backward
from storefront.llm.line_features import (
    FEATURES,
    LineFeatures,
    extract_line_features,
    add_context_features,
)
from storefront.llm.steps import store
from storefront.sources.scratch import scratch_scope

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_LINES = 200_000

_REGULARIZATION_STRENGTH = 3.0


class QualityModel(NamedTuple):
    """A fitted CRF: feature standardization parameters, feature weights and transition scores.

    Blank lines are skipped, and null or entirely blank text scores 0. Long texts are not truncated.
    The score depends only on the text, so duplicate rows get the same score and other columns,
    including ids, may hold any value.
    """

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the quality score of a text column, from 0 to 1."""
        return score_column(text_bytes(column), self._scores)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score() >= threshold)

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, zero-based ``line_number``, ``p_good`` and ``is_good`` per line."""

        def label_batches(batches: Batches) -> Iterator[tuple]:
            for chunk in iter_chunks(batches, "text"):
                lines = extract_line_features(chunk["text"].to_pylist())
                yield chunk["doc_id"].take(lines.text), lines.number, self._marginals(
                    lines
                )

        texts = docs.select(col("doc_id").cast("long"), text_bytes())
        lines = map_batches(
            texts, label_batches, "doc_id long, line_number long, p_good double"
        )
        return lines.withColumn("is_good", col("p_good") >= 0.5)

    def _marginals(self, lines: LineFeatures) -> np.ndarray:
        is_seq_start = np.diff(lines.text, prepend=-1) > 0
        features = add_context_features(
            (lines.features - self.means) / self.scales, is_seq_start
        )
        return forward_backward(
            features @ self.weights, self.transitions, is_seq_start
        ).marginals

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        lines = extract_line_features(texts)
        good_bytes = np.bincount(
            lines.text, lines.length * self._marginals(lines), len(texts)
        )
        return good_bytes / np.maximum(
            np.bincount(lines.text, lines.length, len(texts)), 1
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    The training sample takes the first ``max_documents`` ordered by id hash, then keeps as many
    whole documents as fit within ``max_lines``. Null labels and ids are skipped. An id with
    conflicting labels is treated as bad, and one with several texts uses the lexicographically
    smallest. With no training examples, any text containing a word scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_documents, max_lines)
    line_counts = examples["lines"].to_numpy()
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    features = features.reshape(-1, len(FEATURES)).astype(float)
    means = features.sum(axis=0) / max(len(features), 1)
    variances = np.square(features - means).sum(axis=0) / max(len(features), 1)
    # Floor the scale so a feature with low variance in training cannot dominate at inference.
    scales = np.maximum(np.sqrt(variances), 0.05)

    is_seq_start = np.zeros(len(features), bool)
    is_seq_start[lengths_to_offsets(line_counts)[:-1]] = (
        np.arange(len(line_counts)) % 3 < 2
    )
    design_matrix = add_context_features((features - means) / scales, is_seq_start)
    line_labels = np.repeat(examples["quality"].to_numpy(), line_counts)
    return QualityModel(
        means,
        scales,
        *fit(design_matrix, line_labels, is_seq_start, _REGULARIZATION_STRENGTH),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Return each sampled document's label, line count and line features in deterministic order."""
    id_hash = xxhash64("doc_id").alias("draw")
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(id_hash)
        .limit(max_documents)
    )
    texts = (
        docs.select("doc_id", text_bytes())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(id_hash, "quality")
        .agg(F.min("text").alias("text"))
    )
    schema = "draw long, quality int, lines long, features binary"
    examples = store(map_batches(texts, _featurize_examples, schema))
    selected_hashes, remaining_lines = [], max_lines
    for example_hash, n_lines in sorted(examples.select("draw", "lines").collect()):
        if 0 < n_lines <= remaining_lines:
            selected_hashes.append(example_hash)
            remaining_lines -= n_lines
    selected = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return examples.join(broadcast(selected), "draw").toArrow().sort_by("draw")


def _featurize_examples(batches: Batches) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, "text"):
        lines = extract_line_features(chunk["text"].to_pylist())
        line_counts = np.bincount(lines.text, minlength=len(chunk))
        features = np.split(lines.features, lengths_to_offsets(line_counts)[1:-1])
        yield chunk["draw"], chunk["quality"], line_counts, [
            matrix.tobytes() for matrix in features
        ]
