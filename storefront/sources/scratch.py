"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are kept there and not on executors, so losing an executor loses none of
them. Each application works in a folder of its own, which it makes and which goes when it ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from storefront.sources.files import hadoop_path

_application_folders: dict[str, str] = {}
_materialized: WeakSet[DataFrame] = WeakSet()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory; only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    return root.rstrip("/")


def _get_application_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        scratch_dir = f"{get_checkpoint_root(spark)}/storefront-{uuid4().hex}"
        fs, jvm_path = hadoop_path(spark, scratch_dir)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        _application_folders[app_id] = scratch_dir
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing scope or the application exits."""
    return f"{_scope_folder.get() or _get_application_scratch_dir(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not accumulate it."""
    scope_dir = new_scratch_path(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, jvm_path = hadoop_path(spark, scope_dir)
        fs.delete(jvm_path, True)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Downstream queries get size statistics and column pruning, and iterative jobs get a truncated
    lineage. With ``partition_by``, filters on that column benefit from partition pruning.
    """
    if rows in _materialized and partition_by is None:
        return rows
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df
