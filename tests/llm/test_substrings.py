"""Tests for repeated passage removal, checked against a brute-force sliding window search."""

import random

import pytest

from storefront.llm import queries
from storefront.llm.substrings import factorize, remove_repeated_passages
from tests.helpers import collect_rows
from tests.llm.helpers import (
    BLANK_TEXTS,
    assert_matches_sql_spec,
    documents,
    generate_text,
)


def brute_force_retained_words(rows, window):
    seen, retained = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        retained[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ], len(words)
    return retained


def assert_matches_brute_force(spark, rows, window, **options):
    expected = brute_force_retained_words(rows, window)
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert {
        row.doc_id: (row.text.encode().split(), row.n_words) for row in result
    } == expected
    for row in result:
        assert row.n_removed == sum(span.length for span in row.spans)
        assert row.n_removed == row.n_words - len(expected[row.doc_id][0])


@pytest.mark.parametrize(
    ("window", "max_blocks"), [(1, 4), (6, 1), (9, 8), (9, 10_000)]
)
def test_matches_brute_force_on_random_repetitive_texts(spark, window, max_blocks):
    rng = random.Random(window)
    rows = [
        (n * 7 % 61, " ".join(rng.choices("abc", k=rng.randrange(90))))
        for n in range(61)
    ]
    assert_matches_brute_force(spark, rows, window, max_blocks=max_blocks)


def test_handles_boilerplate_line_and_very_long_document(spark, any_size):
    line = generate_text(15, "line")
    passage = generate_text(60, "passage")
    rows = [
        (
            n,
            f"{generate_text(9, n)} {line if n % 3 else passage}\n{generate_text(9, -n)}",
        )
        for n in range(400)
    ]
    rows += [(-1, f"{generate_text(250_000, 'long')} {passage}"), (400, "la " * 5000)]
    assert_matches_brute_force(spark, rows, 20)


def test_removes_repeat_crossing_factor_boundary(spark):
    rows = [(1, "a b c d e"), (2, "c d e f"), (3, "x  a b c d e f\ty\n z")]
    result_df = remove_repeated_passages(documents(spark, rows), window=4).filter(
        "doc_id = 3"
    )
    assert collect_rows(result_df, "text", "spans") == [("x  y\n z", [(1, 6)])]


def test_factors_reference_matching_earlier_spans(spark):
    passage = generate_text(45, "passage")
    doc_words = {
        n: f"{generate_text(n, n)} {passage} {generate_text(30, -n)} {passage}".split()
        for n in range(1, 6)
    }
    factors = factorize(
        documents(spark, [(n, " ".join(words)) for n, words in doc_words.items()])
    ).collect()
    assert {factor.rank for factor in factors} == set(doc_words)
    for rank, _, start, length, source_rank, source_start in factors:
        assert length >= 20 and (source_rank, source_start) < (rank, start)
        assert (
            doc_words[rank][start:][:length]
            == doc_words[source_rank][source_start:][:length]
        )


@pytest.mark.parametrize("max_blocks", [1, 100])
def test_handles_edge_case_ids_and_texts(spark, max_blocks):
    text = generate_text(30, 0)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (6, "no\u00a0break"),
        *enumerate(BLANK_TEXTS),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), max_blocks=max_blocks)
    assert sorted(
        collect_rows(result_df, "doc_id", "n_words", "n_removed"), key=str
    ) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (5, 30, 0),
        (5, 30, 0),
        (6, 1, 0),
        (None, 30, 30),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_sql_spec(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql_spec(
        queries.repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )
