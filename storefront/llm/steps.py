"""Materialize a step's result in shared storage and clean up its intermediate data.

A corpus is too large to keep all shuffle files on disk until a long job ends. Materializing a step
also truncates the lineage, so losing an executor recomputes at most the current step.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from storefront.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes each, and by default Parquet buffers 100 before checking the page size.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "4"}


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new path (a scratch path by default) and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _enable_shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a transformation to materialize its result and delete its intermediate scratch data."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return store(step(df, *args, **kwargs), path)

    return wrapper
