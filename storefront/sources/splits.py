"""Tag text lines with file and split metadata for order-dependent processing.

Spark divides a large file into *splits*, and a task reads each split's lines in order. Logic that
depends on earlier lines can therefore run in two passes without a shuffle: the first summarizes
each split of the multi-split files, and the second resumes from the summaries of preceding splits.
Every such file has a dedicated task, so the task count bounds the number of summaries.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storefront.functions.times import to_utc_timestamp_ntz

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_KEY_COLUMNS = ["uri", "split_start"]

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def pin_min_partitions(spark: SparkSession) -> None:
    """Pin the minimum partition count so split boundaries are the same in both passes.

    By default Spark derives split sizes from the core count, which can change between passes.
    """
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` from Spark's text source with its file and split metadata."""
    metadata = col("_metadata")
    return text_df.select(
        metadata["file_path"].alias("uri"),
        metadata["file_block_start"].alias("split_start"),
        (metadata["file_block_length"] < metadata["file_size"]).alias("is_part"),
        metadata["file_size"].alias("file_bytes"),
        to_utc_timestamp_ntz(metadata["file_modification_time"]).alias("arrived_at"),
        col("value").alias("line"),
    )


def name_within(root: str, uri: str) -> str:
    """Return a file's path relative to ``root``, a result of ``files.path_without_scheme``."""
    return unquote(urlparse(uri).path)[len(root) + 1 :]


def iter_split_ranges(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, int], int, int]]:
    """Yield the key, start index and exclusive end index of each split in a batch of lines."""
    is_split_start = np.arange(len(batch)) == 0
    for name in SPLIT_KEY_COLUMNS:
        is_split_start[1:] |= np.asarray(
            pc.not_equal(batch[name][1:], batch[name][:-1]), bool
        )
    starts = np.flatnonzero(is_split_start)
    keys = zip(*(batch[name].take(starts).to_pylist() for name in SPLIT_KEY_COLUMNS))
    return (
        (key, *bounds) for key, bounds in zip(keys, pairwise([*starts, len(batch)]))
    )


def iter_complete_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Table]]:
    """Yield each split's key and all of its lines, combining splits that span batches."""
    current_key, slices = None, []
    for batch in batches:
        for key, start, end in iter_split_ranges(batch):
            if slices and key != current_key:
                yield current_key, pa.Table.from_batches(slices)
                slices = []
            current_key = key
            slices.append(batch[start:end])
    if slices:
        yield current_key, pa.Table.from_batches(slices)
