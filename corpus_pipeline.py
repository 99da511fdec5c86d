"""Convert raw documents into token files for language model training.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. Stage output is checkpointed to Parquet, so losing an
executor recomputes at most the current stage. Every stage except the last preserves all input
columns, regardless of name. All stages process texts without truncation and return empty output
for empty input.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from storefront.llm import recipe
from storefront.llm.corpus import read_table
from storefront.llm.decontamination import drop_contaminated
from storefront.llm.mixing import sample_mixture
from storefront.llm.simhash import drop_near_duplicates
from storefront.llm.steps import store
from storefront.session import build_session
from storefront.sources.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return recipe.train_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mix of sources, languages and topics, treating null as a category."""
    return sample_mixture(docs, recipe.get_mixture_targets(), recipe.MIXED_TOKEN_SHARE)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its location and checksum, read back from the files."""
    return recipe.write_tokens(docs, token_dir).digests()


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", draw_mixture),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Token files are written to the new directory ``token_dir``. By default they go to a scratch
    directory that is retained until the application ends.
    """
    token_dir = token_dir or new_scratch_path(spark)
    *selection_stages, (_, write_output) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark):
        for _, stage in selection_stages:
            checkpoint_path = new_scratch_path(spark)
            with scratch_scope(spark):
                docs = store(stage(spark, docs, sf_dir), checkpoint_path)
        return write_output(spark, docs, sf_dir, token_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("token_dir", help="new folder for the token files")
    arguments = parser.parse_args()
    written = run(build_session(), arguments.data_dir, arguments.token_dir)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
