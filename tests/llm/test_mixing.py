"""Tests for mixture raking, checked against a NumPy reference and the target proportions."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from storefront.llm import queries
from storefront.llm.mixing import (
    Target,
    calibrate,
    assign_topic_by_keyword,
    sample_mixture,
    word_count,
)
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.helpers import (
    BLANK_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_sampling_probabilities_match_numpy_raking(spark, any_size):
    token_counts = np.random.default_rng(0).integers(200, 1000, (3, 2, 2))
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4]), np.array([0.45, 0.55])]
    raked = token_counts.astype(float)
    for axis in [0, 1, 2] * 50:
        other_axes = tuple({0, 1, 2} - {axis})
        raked *= np.expand_dims(
            0.1 * token_counts.sum() * shares[axis] / raked.sum(other_axes), other_axes
        )

    rows = [
        (*cell, int(token_counts[cell]))
        for cell in product(*map(range, token_counts.shape))
    ]
    docs_df = make_df(spark, "source int, lang int, topic int, size long", rows)
    targets = {
        name: Target(name, dict(enumerate(axis_shares)))
        for name, axis_shares in zip(docs_df.columns, shares)
    }
    cells = calibrate(docs_df, targets, 0.1, col("size")).collect()
    assert len(cells) == token_counts.size
    for cell, _, size, probability in cells:
        assert probability * size == pytest.approx(raked[tuple(cell)], rel=1e-3)


def test_sampled_tokens_match_target_proportions(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 4 = 0 OR id % 30 = 9, 'de', 'en') AS lang",
    )
    targets = {"source": Target("source", {"web": 2, None: 1}), "lang": Target("lang")}
    sample_pdf = (
        sample_mixture(docs_df, targets, 0.25)
        .withColumn("size", word_count())
        .toPandas()
        .fillna("none")
    )
    total_tokens = sample_pdf["size"].sum()
    assert total_tokens == pytest.approx(0.25 * 4 * 30_000, rel=0.03)
    for name, shares in {"source": [0.25, 0.25, 0.5], "lang": [0.5, 0.5]}.items():
        assert list(
            sample_pdf.groupby(name)["size"].sum() / total_tokens
        ) == pytest.approx(shares, abs=0.02)
    repartitioned_sample_df = sample_mixture(docs_df.repartition(5), targets, 0.25)
    assert {row.doc_id for row in repartitioned_sample_df.collect()} == set(
        sample_pdf["doc_id"]
    )


def test_handles_edge_case_rows_and_source_smaller_than_target(spark):
    rare_rows = [(None, "a b", "rare"), (1, "c", "rare"), (1, "c", "rare")]
    rare_rows += [(2, text, "rare") for text in BLANK_TEXTS]
    docs_df = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [*rare_rows, (3, generate_text(250_000, 0), None)])
    )
    sample_df = sample_mixture(
        docs_df, {"source": Target("source", {"rare": 1}, other_weight=0)}, 0.5
    )
    expected = docs_df.where("source = 'rare'").collect()
    assert sorted(sample_df.collect(), key=str) == sorted(expected, key=str)


def test_handles_inputs_without_tokens(spark):
    targets = {"source": Target("source", exponent=0.5)}
    assert sample_mixture(make_df(spark, DOCS_SCHEMA, []), targets, 0.5).collect() == []
    assert (
        sample_mixture(
            make_df(spark, DOCS_SCHEMA, [(1, None, None)]), targets, 1.0
        ).count()
        == 1
    )


def test_assigns_first_topic_with_matching_keyword(spark):
    rows = [
        (1, "A TOKEN and a License"),
        (2, "see https://example.org"),
        (3, "plain"),
        (4, None),
    ]
    topics_df = (
        documents(spark, rows).orderBy("doc_id").select(assign_topic_by_keyword())
    )
    assert collect_rows(topics_df) == [
        ("legal",),
        ("technical",),
        ("general",),
        ("general",),
    ]


def test_query_avoids_python_udfs_and_document_shuffles(spark, data_root):
    result_df = queries.mixed_documents(spark, str(data_root / "sf0.01"))
    plan = get_physical_plan(result_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )
    assert 400 < result_df.count() < 600
