"""Helpers for running NumPy code over a task's Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

# Once split into words, a chunk of this size takes tens of megabytes as Python objects.
_CHUNK_BYTES = 2**20
_ROWS_PER_BATCH = 2048


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its columns as plain lists or arrays."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(col, field.type)
                for col, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_with_schema, schema)


def score_column(texts: Column, score_fn: Callable[[list], np.ndarray]) -> Column:
    """Score a non-null text column, calling ``score_fn`` on one chunk at a time."""

    def score_batch(values: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": values})], "text")
        return pa.array(
            np.concatenate([[], *(score_fn(c["text"].to_pylist()) for c in chunks)])
        )

    return arrow_udf(score_batch, "double")(texts)


def iter_chunks(
    batches: Batches, column: str, chunk_bytes: int = _CHUNK_BYTES
) -> Batches:
    """Yield slices holding about ``chunk_bytes`` of a non-null column; values are never split."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // chunk_bytes
        for start, end in pairwise([*find_run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch sorted input so that all rows with the same ``key`` are in one batch."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_run_start := find_run_starts(buffer[key].to_numpy())[-1]:
            yield buffer.slice(0, last_run_start)
            buffer = buffer.slice(last_run_start)
    if buffer is not None:
        yield buffer


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    """Convert rows to the columnar batches that ``map_batches`` expects."""
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch_rows))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths; an empty run sums to 0."""
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    )
