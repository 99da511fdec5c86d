"""Tests for language model scoring: exact counts, normalised probabilities and held-out gains."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from storefront.llm import queries
from storefront.llm.bilinear import ModelConfig, BilinearModel
from storefront.llm.corpus import text_bytes
from storefront.llm.lm_scoring import score_with_language_model
from storefront.llm.vocabulary import build_vocabulary, count_tokens
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import (
    BLANK_TEXTS,
    WORDS,
    documents,
    generate_text,
    read_stored_rows,
)

EXACT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
SMALL_ARCHITECTURE = ModelConfig(symbols=300, class_size=16, batch_size=128)


def brute_force_unigram_scores(rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_next_symbol_probabilities_sum_to_one():
    model = BilinearModel(np.arange(300, 0, -1), SMALL_ARCHITECTURE)
    model.weights[:] = np.random.default_rng(0).normal(0, 0.7, model.weights.shape)
    sequences = np.array([[5, 200, 17, symbol] for symbol in range(300)])
    log_probs = model.log_probabilities(sequences.ravel(), np.full(300, 4)).reshape(
        sequences.shape
    )
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1, abs=1e-5)
    assert log_probs[:, 0] == pytest.approx(log_probs[0, 0], abs=1e-5)


def test_known_and_unknown_word_probabilities_sum_to_one_per_symbol(spark):
    word_counts = Counter(generate_text(2000, 0).split())
    texts_df = documents(spark, [(1, " ".join(word_counts.elements()))]).select(
        text_bytes()
    )
    vocabulary = build_vocabulary(count_tokens(texts_df), 300, 1000)
    unknown_words = {f"{word[0]}???" for word in word_counts}
    symbols, *_, word_log_probs, _ = vocabulary.encode(
        pa.array([*word_counts, *unknown_words], pa.binary())
    )
    prob_sums = Counter()
    for symbol, log_prob in zip(symbols, word_log_probs):
        prob_sums[symbol] += 10**log_prob
    assert len(prob_sums) < len(word_counts) and list(
        prob_sums.values()
    ) == pytest.approx([1] * len(prob_sums))


def test_learns_word_order(spark):
    def make_ordered_words(offset):
        return [WORDS[(offset + step) % 30] for step in range(60)]

    rows = [(n, " ".join(make_ordered_words(n))) for n in range(1, 800)]
    rows += [
        (-1, " ".join(make_ordered_words(3))),
        (-2, " ".join(random.Random(0).sample(make_ordered_words(3), 60))),
    ]
    result_df = score_with_language_model(
        documents(spark, rows), col("doc_id") < 0, SMALL_ARCHITECTURE
    )
    shuffled, ordered = result_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < 3 * ordered.score


def test_handles_edge_case_rows_and_long_tail_words(spark, any_size):
    rows = [
        (n, f"{generate_text(40, n)} \u00c9A only{n} {'long' * 30}")
        for n in range(10, 40)
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "No Id"),
        (8, generate_text(250_000, 8)),
    ]
    rows += enumerate(BLANK_TEXTS)
    docs_df = documents(spark, rows)
    result_df = score_with_language_model(
        docs_df, col("doc_id") % 4 == 0, SMALL_ARCHITECTURE, head_words=60
    )
    expected = brute_force_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0
    )
    assert_same_rows(collect_rows(result_df, *EXACT_COLUMNS), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_rows(result_df, "score"))


def test_handles_empty_training_set_and_empty_input(spark):
    result_df = score_with_language_model(
        documents(spark, [(1, "a b")]), lit(True), shards=1
    )
    assert collect_rows(result_df, *EXACT_COLUMNS) == [(1, True, 3, 0, 0, 0.0)]
    assert (
        score_with_language_model(documents(spark, []), lit(False), shards=1).collect()
        == []
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, data_root
):
    rows = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    result_df = queries.language_model_scores(spark, str(data_root / "sf0.01"))
    expected = brute_force_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_same_rows(collect_rows(result_df, *EXACT_COLUMNS), expected)
    gain_df = result_df.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain_df.first()[0] > 0.1
