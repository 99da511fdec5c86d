"""Tests for the line-level quality model, using brute-force enumeration and held-out documents."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, nvl, when

from storefront.llm import queries, recipe
from storefront.llm.corpus import read_table
from storefront.llm.crf import forward_backward
from storefront.llm.quality import fit_quality_model
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.helpers import BLANK_TEXTS, documents, generate_text, read_stored_rows


def good(lines, seed):
    return "\n".join(
        f"{generate_text(12 + n % 9, f'{seed} {n}').capitalize()}."
        for n in range(lines)
    )


def bad(lines, seed):
    # Simulate low-quality text by uppercasing prose and inserting symbols.
    return good(lines, seed).upper().replace(" ", "### ")


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (good if n % 3 else bad)(1 + n % 5, n)) for n in range(150)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (999, 0), (150, 1)]
    labels_df = make_labels_df(
        spark, [(n, min(n % 3, 1)) for n in range(150)] + edge_case_labels
    )
    return fit_quality_model(
        documents(spark, [*rows, *rows[:5], (150, None), (None, "x")]), labels_df
    )


@pytest.mark.parametrize("size", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(size):
    rng = np.random.default_rng(size)
    emissions = rng.normal(0, 3, size)
    transitions = rng.normal(0, 2, (2, 2))
    is_chain_start = np.arange(size) % 4 == 0
    label_sequences = np.array(list(product((0, 1), repeat=size)))
    transition_scores = (
        transitions[np.roll(label_sequences, 1, axis=1), label_sequences]
        @ ~is_chain_start
    )
    weights = np.exp(label_sequences @ emissions + transition_scores)
    posterior = forward_backward(emissions, transitions, is_chain_start)
    assert posterior.marginals == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_mixed_quality_document_has_per_line_labels_and_length_weighted_score(
    spark, model
):
    lines = [
        *good(3, "a").split("\n"),
        "",
        *bad(4, "b").split("\n"),
        *good(3, "c").split("\n"),
    ]
    docs_df = documents(spark, [(1, "\n".join(lines))])
    labelled_lines = model.label_lines(docs_df).orderBy("line_number").collect()
    assert [row.line_number for row in labelled_lines if not row.is_good] == [
        4,
        5,
        6,
        7,
    ]
    lengths = [len(line.encode()) for line in lines if line]
    expected = np.average([row.p_good for row in labelled_lines], weights=lengths)
    assert docs_df.select(model.score()).first()[0] == pytest.approx(expected)


def test_handles_edge_case_rows(spark, model):
    accepted_rows = [
        (None, good(2, 1)),
        (7, good(3, 2)),
        (7, good(3, 2)),
        (8, good(20_000, 3)),
    ]
    rejected_rows = [(9, f"{good(50, 4)}\n{bad(20_000, 5)}"), *enumerate(BLANK_TEXTS)]
    actual = model.keep_good(documents(spark, accepted_rows + rejected_rows)).collect()
    assert sorted(actual, key=str) == sorted(
        documents(spark, accepted_rows).collect(), key=str
    )
    assert (
        collect_rows(documents(spark, rejected_rows[1:]).select(model.score()))
        == [(0.0,)] * 3
    )


def test_handles_empty_inputs(spark, model):
    assert model.keep_good(documents(spark, [])).collect() == []
    untrained_model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert collect_rows(
        documents(spark, [(1, "word")]).select(untrained_model.score())
    ) == [(0.5,)]


def test_predicts_held_out_labels_without_shuffle(spark, data_root):
    true_labels = dict(
        read_stored_rows(data_root / "sf0.1", "labels", "doc_id", "quality")
    )
    result_df = queries.quality_scores(spark, str(data_root / "sf0.1"))
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in true_labels
    ]
    assert np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    flipped_label = when(recipe.is_quality_holdout(), 1 - col("quality"))
    flipped_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", nvl(flipped_label, "quality")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_model, flipped_model = (
        recipe.train_quality_model(spark, path) for path in (data_dir, str(tmp_path))
    )
    assert np.array_equal(original_model.weights, flipped_model.weights)
