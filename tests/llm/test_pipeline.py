"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from storefront.llm.corpus import read_table
from storefront.llm.steps import store
from storefront.llm.token_files import TokenStore
from tests.helpers import make_df, collect_rows
from tests.llm.helpers import read_stored_rows, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def get_pipeline_outputs(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = store(stage(spark, docs_df, str(data_dir)))
    return results


def ids(rows):
    return sorted((row.doc_id for row in rows.select("doc_id").collect()), key=str)


@pytest.fixture(scope="module")
def stage_results(spark, data_root):
    data_dir = data_root / "sf0.01"
    return get_pipeline_outputs(
        spark, read_table(spark, str(data_dir), "documents"), data_dir
    )


def test_stages_filter_their_input_and_run_writes_token_files(
    spark, data_root, stage_results, tmp_path
):
    quality_ids, deduped_ids, clean_ids, mixed_ids, written_ids = map(
        set, map(ids, stage_results.values())
    )
    assert (
        set(range(1000))
        > quality_ids
        > deduped_ids
        > clean_ids
        > mixed_ids
        == written_ids
        != set()
    )
    result_df = corpus_pipeline.run(
        spark, str(data_root / "sf0.01"), str(tmp_path / "tokens")
    )
    assert sorted(collect_rows(result_df)) == sorted(
        collect_rows(stage_results["token_files"])
    )
    assert (
        set(ids(TokenStore(spark, str(tmp_path / "tokens")).documents())) == written_ids
    )


def test_each_stage_drops_expected_edge_case_rows(spark, data_root, stage_results):
    clean_rows = (
        stage_results["decontamination"]
        .filter("n_chars > 2000")
        .orderBy("doc_id")
        .take(4)
    )
    first, second, third, fourth = (row.text for row in clean_rows)
    (benchmark_text,), *_ = read_stored_rows(data_root / "sf0.01", "benchmark", "text")
    # Document 3 is a low-quality example made by adding noise to a clean text.
    texts = [(1, first), (1, first), (2, f"{first} "), (3, second.replace(" ", "### "))]
    texts += [
        (4, f"{third}\n{benchmark_text}"),
        (None, second),
        (5, None),
        (6, ""),
        (7, fourth),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [(*row, None, None, None) for row in texts])
    )
    results = get_pipeline_outputs(spark, docs_df, data_root / "sf0.01")
    assert ids(results["quality"]) == [1, 1, 2, 4, 7, None]
    assert ids(results["near_duplicates"]) == [1, 4, 7, None]
    assert ids(results["decontamination"]) == [1, 7, None]
    assert ids(results.pop("token_files")) == ids(results["mixing"])
    assert all(
        set(stage_df.collect()) <= set(docs_df.collect())
        for stage_df in results.values()
    )


def test_handles_empty_input(spark, data_root):
    results = get_pipeline_outputs(
        spark, make_df(spark, DOCS_SCHEMA, []), data_root / "sf0.001"
    )
    assert all(stage_df.isEmpty() for stage_df in results.values())
