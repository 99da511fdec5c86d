"""Tests that stored steps clean up intermediate files and recover from lost shuffle output."""

from pathlib import Path
from urllib.parse import urlparse

from storefront.llm import queries
from storefront.llm.steps import store, stored_step
from tests.helpers import assert_same_rows, collect_rows


def test_stored_step_deletes_intermediate_files(spark):
    @stored_step
    def double_ids(df):
        intermediate_df = store(df)
        intermediate_paths.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.selectExpr("id * 2 AS id")

    intermediate_paths = []
    assert sorted(collect_rows(double_ids(spark.range(3)))) == [(0,), (2,), (4,)]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def test_result_is_unchanged_after_shuffle_output_loss(spark, data_root, as_if_large):
    result_df = queries.repeated_passages(spark, str(data_root / "sf0.001"))
    expected = collect_rows(result_df)

    # In local mode one executor holds all shuffle output, so Spark must recompute every stage.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert_same_rows(collect_rows(result_df), expected)
