"""Parse CSV files into records: ``file_path``, ``record_no``, ``record_text`` and ``broken_quote``.

Lines end with LF or CRLF. A record ends at the first line ending outside a quoted field. If a
quoted field is unterminated, or is followed by anything other than a comma or a line ending, only
the record's first line is emitted, flagged as malformed, and parsing resumes on the next line.

Quoted fields may contain line breaks, so Spark's CSV reader needs a single task per multiline file.
This module reads files in splits and shuffles only the records that cross a split boundary.
"""

import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    decode,
    encode,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from storefront.operators.skew import get_shuffle_partitions
from storefront.sources.csv_quoting import (
    ALL_SPLIT_CONTEXTS,
    LineBlock,
    SplitSummary,
    SplitContext,
)
from storefront.sources.files import path_exists, path_without_scheme
from storefront.sources.schemas import DATASETS
from storefront.sources.scratch import materialize
from storefront.sources.splits import (
    SPLIT_KEY_COLUMNS,
    pin_min_partitions,
    name_within,
    with_split_metadata,
    iter_complete_splits,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY_SPLIT_BYTES = 2**20

# Maps each byte to one character, so string functions preserve invalid UTF-8.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# ``part`` is null for a complete record and orders the fragments of a record that spans splits.
_FRAGMENT_SCHEMA = "file_path string, record_no long, record_text binary, broken_quote boolean, part long"
_SPLIT_SUMMARY_SCHEMA = "uri string, start long, file_bytes long, bytes_read long, outcomes array<array<long>>"

# A dataset is either the directory raw/<dataset>/ (recursive) or the single file raw/<dataset>.csv.
_DATASET_PATH_PATTERN = r"(?s)^raw/([^/]+)(?:/.*)?\.csv\z"


def is_header() -> Column:
    """Return a predicate that matches the first record of each file."""
    return col("record_no") == 1


def with_dataset(
    records_df: DataFrame, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Filter records to the given datasets and add a ``dataset`` column."""
    datasets = list(datasets)
    # The prefix filter is redundant with the regex, but it can be pushed down for data skipping.
    prefix_filter = " OR ".join(
        f"startswith(file_path, 'raw/{dataset}')" for dataset in datasets
    )
    return (
        records_df.filter(prefix_filter)
        .withColumn("dataset", regexp_extract("file_path", _DATASET_PATH_PATTERN, 1))
        .filter(col("dataset").isin(datasets))
    )


def read_csv_records(
    spark: SparkSession, folder: str, recursive: bool = True
) -> DataFrame:
    """Read records from all ``.csv`` files in ``folder``, with file paths relative to it."""
    return _read_records(spark, [folder], folder, recursive)


def read_export_records(
    spark: SparkSession, folder: str, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Read records for the given datasets under ``<folder>/raw/``, skipping all other files.

    Raises FileNotFoundError if none of the datasets exist, since the load would empty the tables.
    """
    candidates = (
        f"{folder}/raw/{dataset}{ext}" for dataset in datasets for ext in ("", ".csv")
    )
    paths = [path for path in candidates if path_exists(spark, path)]
    if not paths:
        raise FileNotFoundError(f"No exports to load under {folder}/raw")
    return _read_records(spark, paths, folder, recursive=True)


def parse_csv_records(
    files_df: DataFrame, split_bytes: int = BODY_SPLIT_BYTES
) -> DataFrame:
    """Parse the ``.csv`` files in a DataFrame of ``file_path`` and ``body`` (the full contents).

    Bodies larger than ``split_bytes`` are distributed across tasks in splits of about that size.
    """

    def parse_bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, body in zip(*(column.to_pylist() for column in batch.columns)):
                if body := body.removeprefix(BOM_UTF8):
                    block = LineBlock(pa.array(body.removesuffix(b"\n").split(b"\n")))
                    yield _build_fragments(
                        path, block, SplitContext(lacks_line_feed=body[-1:] != b"\n")
                    )

    bodies_df = files_df.filter(
        col("file_path").endswith(".csv") & col("body").isNotNull()
    )
    bodies_df = bodies_df.select("file_path", col("body").cast("binary"))
    is_large = length("body") > split_bytes
    small_df = _fragments_to_records(
        bodies_df.filter(~is_large).mapInArrow(parse_bodies, _FRAGMENT_SCHEMA)
    )
    return small_df.union(
        _parse_splits(_distribute_lines(bodies_df.filter(is_large), split_bytes), str)
    )


def _distribute_lines(bodies_df: DataFrame, split_bytes: int) -> DataFrame:
    """Explode file bodies into lines, partitioned and tagged as if read from file splits."""
    uri_col, start_col = SPLIT_KEY_COLUMNS
    text = regexp_replace(
        decode("body", _BYTE_PRESERVING_ENCODING),
        f"^{BOM_UTF8.decode(_BYTE_PRESERVING_ENCODING)}",
        "",
    )
    files_df = bodies_df.filter(col("body") != lit(BOM_UTF8)).select(
        col("file_path").alias(uri_col),
        length("body").cast("long").alias("file_bytes"),
        F.split(regexp_replace(text, r"\n\z", ""), "\n").alias("lines"),
    )
    lines_per_split = ceil(size("lines") / col("file_bytes") * split_bytes).cast("int")
    chunks = transform(
        sequence(lit(1), size("lines"), lines_per_split),
        lambda n: struct(
            n.cast("long").alias(start_col),
            F.slice("lines", n, lines_per_split).alias("run"),
        ),
    )
    splits_df = files_df.select(uri_col, "file_bytes", inline(chunks))
    splits_df = materialize(
        splits_df.repartition(get_shuffle_partitions(splits_df), *SPLIT_KEY_COLUMNS)
    )
    lines_df = splits_df.select(
        *SPLIT_KEY_COLUMNS, "file_bytes", explode("run").alias("line")
    )
    return lines_df.withColumns(
        {"line": encode("line", _BYTE_PRESERVING_ENCODING), "is_part": lit(True)}
    )


def _read_records(
    spark: SparkSession, paths: list[str], folder: str, recursive: bool
) -> DataFrame:
    pin_min_partitions(spark)
    text_df = spark.read.text(
        paths, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=recursive
    )
    lines_df = (
        with_split_metadata(text_df)
        .withColumn("line", col("line").cast("binary"))
        .drop("arrived_at")
    )
    return _parse_splits(
        lines_df, partial(name_within, path_without_scheme(spark, folder))
    )


def _parse_splits(lines_df: DataFrame, uri_to_path: Callable[[str], str]) -> DataFrame:
    """Parse split-tagged lines into records; ``uri_to_path`` maps ``uri`` to ``file_path``."""
    plan = _plan_splits(lines_df.filter("is_part"))

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri, start), split in iter_complete_splits(batches):
            if split["is_part"][0].as_py():
                context, record_offset = plan[uri, start]
            else:
                lacks_line_feed = _lacks_line_feed(
                    split["file_bytes"][0].as_py(), _count_bytes_read(split)
                )
                context = SplitContext(lacks_line_feed=lacks_line_feed)
                record_offset = 0
            block = LineBlock(split["line"].combine_chunks())
            yield _build_fragments(
                uri_to_path(uri), block, context, record_offset, start
            )

    fragments_df = lines_df.mapInArrow(parse_partition, _FRAGMENT_SCHEMA)
    if not any(context.starts_inside for context, _ in plan.values()):
        return _fragments_to_records(fragments_df)
    parts = collect_list(
        struct("part", col("record_text").cast("string").alias("text"))
    )
    fragments_by_record = fragments_df.filter("part IS NOT NULL").groupBy(
        "file_path", "record_no"
    )
    reassembled_df = fragments_by_record.agg(
        array_join(sort_array(parts)["text"], "\n"), lit(False)
    )
    return _fragments_to_records(fragments_df.filter("part IS NULL")).union(
        reassembled_df
    )


def _fragments_to_records(fragments_df: DataFrame) -> DataFrame:
    return fragments_df.withColumn(
        "record_text", col("record_text").cast("string")
    ).drop("part")


def _build_fragments(
    path: str,
    block: LineBlock,
    context: SplitContext,
    record_offset: int = 0,
    split_start: int = 0,
) -> pa.RecordBatch:
    texts, is_malformed, is_partial = block.records(context)
    return pa.record_batch(
        {
            "file_path": pa.repeat(path, len(texts)),
            "record_no": np.arange(len(texts))
            + record_offset
            + (not context.starts_inside),
            "record_text": texts,
            "broken_quote": is_malformed,
            "part": pa.array(np.full(len(texts), split_start), mask=~is_partial),
        }
    )


def _count_bytes_read(split: pa.Table) -> int:
    return sum(chunk.total_values_length for chunk in split["line"].chunks) + len(split)


def _lacks_line_feed(file_bytes: int, bytes_read: int) -> bool:
    """Infer from byte counts whether the file lacks a trailing line feed.

    Spark strips the byte-order mark and does not report whether the last line was terminated.
    """
    return file_bytes - bytes_read not in (0, len(BOM_UTF8))


def _plan_splits(
    lines_df: DataFrame,
) -> dict[tuple[str, int], tuple[SplitContext, int]]:
    """Map each split to its parsing context and the number of records that start before it."""

    def summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, split in iter_complete_splits(batches):
            block = LineBlock(split["line"].combine_chunks())
            summaries = [
                list(map(int, block.outcome(context))) for context in ALL_SPLIT_CONTEXTS
            ]
            (row,) = split.select([*SPLIT_KEY_COLUMNS, "file_bytes"])[:1].to_pylist()
            row |= {"bytes_read": _count_bytes_read(split), "outcomes": summaries}
            yield pa.RecordBatch.from_pylist([row])

    def get_summary(split: Row, context: SplitContext) -> SplitSummary:
        record_count, *flags = split.outcomes[ALL_SPLIT_CONTEXTS.index(context)]
        return SplitSummary(record_count, *map(bool, flags))

    plan = {}
    for uri, rows in groupby(
        sorted(lines_df.mapInArrow(summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect()),
        itemgetter(0),
    ):
        splits = list(rows)
        lacks_line_feed = _lacks_line_feed(
            splits[0].file_bytes, sum(split.bytes_read for split in splits)
        )
        end_contexts = [SplitContext(lacks_line_feed=lacks_line_feed)]
        for split in reversed(splits[1:]):
            closes_later = get_summary(split, end_contexts[-1]).closes_earlier_field
            end_contexts.append(SplitContext(closes_later=closes_later))
        in_quotes, record_offset = False, 0
        for split, end_context in zip(splits, reversed(end_contexts)):
            context = end_context._replace(starts_inside=in_quotes)
            plan[uri, split.start] = context, record_offset
            record_count, in_quotes, _ = get_summary(split, context)
            record_offset += record_count
    return plan
