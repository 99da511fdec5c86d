"""Read JSON clickstream files as *line records*, from a table of whole files or from a folder.

A line record has the file-level columns ``file_name``, ``arrived_at`` and ``file_bytes``, plus
``event_data`` and ``metadata_file_row_number``, a 1-based index over non-blank lines. The last two
are null in placeholder rows, which ensure that every file has at least one row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, posexplode_outer, split, when

from storefront.functions.text import has_content
from storefront.functions.times import to_utc_timestamp_ntz
from storefront.sources.files import (
    hadoop_path,
    relative_file_path,
    path_without_scheme,
)
from storefront.sources.splits import (
    SPLIT_KEY_COLUMNS,
    pin_min_partitions,
    name_within,
    with_split_metadata,
    iter_split_ranges,
)

MAX_FILES_PER_BATCH = 100_000

FILE_COLUMNS = ["file_name", "arrived_at", "file_bytes"]
ROW_NUMBER = "metadata_file_row_number"
FILE_LINES_SCHEMA = (
    f"file_name string, arrived_at timestamp_ntz, file_bytes long, {ROW_NUMBER} long,"
    " event_data string"
)

_JSON_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


def deduplicate_files(notifications: DataFrame) -> DataFrame:
    """Deduplicate on ``file_name``, ``arrived_at`` and ``body``, and add each file's byte size."""
    size = octet_length("body").cast("long").alias("file_bytes")
    return notifications.select("file_name", "arrived_at", size, "body").distinct()


def split_lines(files: DataFrame) -> DataFrame:
    """Explode whole files, as returned by ``deduplicate_files``, into line records."""
    lines = posexplode_outer(F.filter(split("body", "\n"), has_content))
    numbered = files.select(*FILE_COLUMNS, lines.alias("index", "event_data"))
    return numbered.select(
        *FILE_COLUMNS, (col("index") + 1).cast("long").alias(ROW_NUMBER), "event_data"
    )


def to_raw_clicks(lines: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert line records to the raw clickstream schema, dropping placeholder rows."""
    file_name = col("file_name").alias("metadata_filename")
    non_blank_lines = lines.filter(col(ROW_NUMBER).isNotNull())
    return non_blank_lines.select(
        "event_data", file_name, ROW_NUMBER, ingested_at.alias("ingested_at")
    )


def list_click_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``FILE_COLUMNS`` for the files currently in the folder, without opening them."""
    files = spark.read.format("binaryFile").load(folder, **_JSON_READ_OPTIONS)
    non_empty_files = files.select(
        relative_file_path(spark, folder), "modificationTime", "length"
    ).toDF(*FILE_COLUMNS)
    # Spark lists zero-byte files but returns no rows for them.
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    names = uris.select(relative_file_path(spark, folder, "uri").alias("file_name"))
    empty_names = names.join(non_empty_files, "file_name", "left_anti").toArrow()[
        "file_name"
    ]
    mtimes_ms = [
        _get_modification_millis(spark, f"{folder}/{name}")
        for name in empty_names.to_pylist()
    ]
    empty_files = spark.createDataFrame(
        pa.table({"name": empty_names, "at": pa.array(mtimes_ms, "int64")})
    )
    listing = non_empty_files.union(
        empty_files.selectExpr("name", "timestamp_millis(at)", "0L")
    )
    return listing.withColumn("arrived_at", to_utc_timestamp_ntz("arrived_at"))


def _get_modification_millis(spark: SparkSession, path: str) -> int:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getFileStatus(jvm_path).getModificationTime()


def read_listed_files(listed: DataFrame, folder: str, whole: bool = False) -> DataFrame:
    """Read a folder as text, skipping files modified outside the time range of ``listed``."""
    pin_min_partitions(listed.sparkSession)
    text_df = listed.sparkSession.read.text(
        folder, wholetext=whole, lineSep="\n", **_JSON_READ_OPTIONS
    )
    bounds = listed.select(
        *(agg("arrived_at").cast("string") for agg in (F.min, F.max))
    ).first()
    min_ts, max_ts = (lit(bound and f"{bound}Z").cast("timestamp") for bound in bounds)
    return text_df.filter(
        col("_metadata.file_modification_time").between(min_ts, max_ts)
    )


def stream_click_folder(
    spark: SparkSession, folder: str, whole: bool = False, remember: str = "1d"
) -> DataFrame:
    """Read a folder as a text stream, including files that already exist.

    ``remember`` sets ``maxFileAge``: the stream tracks file names within that age of its newest
    file and ignores late-arriving files with an older modification time.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=remember
    )
    return reader.text(folder, wholetext=whole, lineSep="\n", **_JSON_READ_OPTIONS)


def stream_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw clicks for the real-time jobs, using file arrival time as the ingestion time.

    These jobs have no load history for detecting late files, so ``maxFileAge`` is effectively
    unlimited.
    """
    text_df = stream_click_folder(spark, folder, whole=True, remember="36500d")
    return to_raw_clicks(
        split_lines(to_whole_files(text_df, folder)), col("arrived_at")
    )


def to_whole_files(text_df: DataFrame, folder: str) -> DataFrame:
    """Convert ``wholetext`` rows from a folder to the output schema of ``deduplicate_files``."""
    return text_df.select(
        relative_file_path(text_df.sparkSession, folder).alias("file_name"),
        to_utc_timestamp_ntz("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_size").alias("file_bytes"),
        col("value").alias("body"),
    )


def add_line_numbers(lines: DataFrame, folder: str) -> DataFrame:
    """Convert the output of ``with_split_metadata`` to line records numbered within each file.

    Large files stay distributed across the tasks that read their splits.
    """
    lines = lines.withColumn("line", when(has_content("line"), col("line")))
    root = path_without_scheme(lines.sparkSession, folder)
    line_offsets = {}
    file_totals = {}
    split_counts = (
        lines.filter("is_part").groupBy(SPLIT_KEY_COLUMNS).agg(F.count("line"))
    )
    for uri, start, count in sorted(split_counts.collect()):
        line_offsets[uri, start] = file_totals.get(uri, 0)
        file_totals[uri] = line_offsets[uri, start] + count

    def number_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, count = None, 0
        for batch in batches:
            is_non_blank = np.asarray(batch["line"].is_valid())
            is_part = np.asarray(batch["is_part"])
            line_numbers = np.empty(len(batch), np.int64)
            file_names = np.empty(len(batch), object)
            for split_key, start, end in iter_split_ranges(batch):
                if split_key != current_key:
                    current_key = split_key
                    count = line_offsets[split_key] if is_part[start] else 0
                line_numbers[start:end] = count + np.cumsum(is_non_blank[start:end])
                file_names[start:end], count = (
                    name_within(root, split_key[0]),
                    line_numbers[end - 1],
                )
            file_arrays = (
                pa.array(file_names, pa.string()),
                batch["arrived_at"],
                batch["file_bytes"],
            )
            line_arrays = pa.array(line_numbers, mask=~is_non_blank), batch["line"]
            yield pa.record_batch(
                [*file_arrays, *line_arrays], [*FILE_COLUMNS, ROW_NUMBER, "event_data"]
            )

    return lines.mapInArrow(number_lines, FILE_LINES_SCHEMA)


def read_listed_lines(listed: DataFrame, folder: str) -> DataFrame:
    """Read line records from the non-empty files in ``listed``.

    The result may also include unlisted files modified in the same time range.
    """
    return add_line_numbers(
        with_split_metadata(read_listed_files(listed, folder)), folder
    )
