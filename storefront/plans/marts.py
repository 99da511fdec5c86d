"""Publish the model tables so that any Spark application can read them by name."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from storefront.models.catalog import TABLE_MODELS, Models
from storefront.plans.parallel import run_concurrently
from storefront.sources.publication import Publication


def publish_marts(models: Models, publication: Publication) -> None:
    """Publish the seven model tables once all are written and their row counts are verified."""
    model_dfs = [models[name] for name in TABLE_MODELS]

    def write_draft(df: DataFrame) -> str:
        return publication.draft(df, expected_rows=df.count())

    draft_paths = run_concurrently(
        publication.spark, [partial(write_draft, df) for df in model_dfs]
    )
    for name, path in zip(TABLE_MODELS, draft_paths):
        publication.publish(name, path)


def describe_marts(publication: Publication) -> DataFrame:
    """Read back the published tables and report each column's type, counts and control total."""
    reader = publication.spark.read
    profiles = (
        _describe_table(name, reader.parquet(publication.address(name)))
        for name in TABLE_MODELS
    )
    return reduce(DataFrame.union, profiles)


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        struct(
            lit(name).alias("model_name"),
            lit(column.lower()).alias("column_name"),
            lit(position).alias("column_position"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            F.sum(column if dtype == "double" else lit(None)).alias("control_total"),
        )
        for position, (column, dtype) in enumerate(df.dtypes, 1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
