"""Exactly-once loading of JSON click files into the raw click table, and compaction of that table.

JSON objects go to the raw table and all other lines are quarantined. The load history gets one row
per file and is the only state used to detect new files. Streaming ingestion and one-off backfills
can therefore alternate on the same warehouse, and either can be rerun at any point.

A load stages drafts for all three tables and commits the raw table's first, along with the names
of the other two drafts. If it is interrupted after that, the next load commits them.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    when,
    zeroifnull,
)

from storefront.functions.money import sum_or_zero
from storefront.functions.times import day_of, to_utc_timestamp_ntz
from storefront.models.staging import flag_valid_events
from storefront.plans.parallel import run_concurrently
from storefront.sources import click_files
from storefront.sources.click_files import FILE_COLUMNS, ROW_NUMBER
from storefront.sources.schemas import LOAD_HISTORY_SCHEMA, RAW_CLICKSTREAM, RAW_TABLES
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Table, Warehouse

CLICK_QUARANTINE = "click_quarantine"
CLICK_HISTORY = "click_load_history"

# Takes a file listing and its folder, and returns the lines of the listed files.
FolderReader = Callable[[DataFrame, str], DataFrame]

_DERIVED_TABLE_SCHEMAS = {
    CLICK_QUARANTINE: RAW_TABLES[RAW_CLICKSTREAM],
    CLICK_HISTORY: LOAD_HISTORY_SCHEMA,
}


def load_click_files(
    notices: DataFrame,
    warehouse: Warehouse,
    split: Callable[[DataFrame], DataFrame] = click_files.split_lines,
) -> None:
    """Load new files from notifications with ``file_name``, ``arrived_at`` and ``body``."""
    _load_lines(
        split(_filter_new_files(click_files.deduplicate_files(notices), warehouse)),
        warehouse,
    )


def load_file_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Load the lines that belong to new files."""
    _load_lines(_filter_new_files(lines, warehouse), warehouse)


def load_click_folder(
    folder: str,
    warehouse: Warehouse,
    read: FolderReader = click_files.read_listed_lines,
) -> DataFrame:
    """Load the new files currently in ``folder`` and return its full file listing.

    No files are opened if none are new.
    """
    listing = click_files.list_click_folder(warehouse.spark, folder)
    new_files = materialize(_filter_new_files(listing, warehouse))
    lines = read(new_files, folder).join(new_files, FILE_COLUMNS, "left_semi")
    _load_lines(
        lines.unionByName(new_files.filter("file_bytes = 0"), allowMissingColumns=True),
        warehouse,
    )
    return listing


def backfill(notices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load any missed files and report the load status of each input file.

    A file is 'skipped' if it is already in the table. Otherwise it is 'loaded', 'partial' or
    'failed' when all, some or none of its lines are valid events, or 'empty' if it has no lines.
    """
    version_before = _sync_load_history(warehouse).version
    load_click_files(notices, warehouse)
    return _build_backfill_report(
        notices, warehouse.table(CLICK_HISTORY), version_before
    )


def backfill_folder(
    folder: str,
    warehouse: Warehouse,
    read: FolderReader = click_files.read_listed_lines,
) -> DataFrame:
    """Backfill the JSON files currently in ``folder``; see ``backfill`` for the report."""
    version_before = _sync_load_history(warehouse).version
    listing = load_click_folder(folder, warehouse, read)
    return _build_backfill_report(
        listing, warehouse.table(CLICK_HISTORY), version_before
    )


def compact_clicks(warehouse: Warehouse) -> None:
    """Compact the data loaded since the last compaction into a few files per ingestion day.

    Rows are unchanged, and the result is committed only if the input and output row counts match.
    """
    warehouse.table(RAW_CLICKSTREAM).compact()


def read_clicks_ingested_on(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the raw clicks ingested on ``day``, skipping compacted files from other days."""
    day_filter = warehouse.spark.range(1).select(lit(day).alias("ingested_at"))
    return (
        warehouse.table(RAW_CLICKSTREAM)
        .read_near(day_filter)
        .filter(day_of("ingested_at") == day)
    )


def _sync_load_history(warehouse: Warehouse) -> Table:
    """Commit any pending drafts and return the load history, in sync with the raw table."""
    raw = warehouse.table(RAW_CLICKSTREAM)
    for name, draft in raw.progress.items() if isinstance(raw.progress, dict) else ():
        if (table := warehouse.table(name)).progress != draft:
            table.append_draft(draft, _DERIVED_TABLE_SCHEMAS[name], progress=draft)
    history = warehouse.table(CLICK_HISTORY)
    if raw.exists and not history.exists:
        # The raw table was populated externally, so file sizes and arrival times are unknown.
        lines = raw.read().selectExpr(
            "*",
            "metadata_filename AS file_name",
            "CAST(NULL AS timestamp_ntz) AS arrived_at",
            "CAST(NULL AS bigint) AS file_bytes",
            "true AS is_event",
        )
        history.append(_build_load_history(lines))
    return history


def _filter_new_files(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Exclude processed files by name; a file that yielded no events is retried if it changed."""
    history = _sync_load_history(warehouse)
    if not history.exists:
        return df
    input_files = materialize(df.select(FILE_COLUMNS).distinct())
    entries = history.read_near(input_files).selectExpr(
        "file_name", "rows_loaded", "struct(arrived_at, file_bytes) AS met"
    )
    # Restrict the history to the input file names to avoid shuffling the lines.
    processed = input_files.join(entries, "file_name")
    processed = processed.filter(
        "rows_loaded > 0 OR met = struct(arrived_at, file_bytes)"
    )
    return df.join(materialize(processed.select("file_name")), "file_name", "left_anti")


def _load_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    raw = warehouse.table(RAW_CLICKSTREAM)
    ingested_at = col("ingested_at")
    lines = flag_valid_events(lines).withColumn(
        "ingested_at", to_utc_timestamp_ntz(current_timestamp())
    )
    lines.persist()
    try:
        if raw.exists and lines.isEmpty():
            return
        outputs = {
            RAW_CLICKSTREAM: click_files.to_raw_clicks(
                lines.filter("is_event"), ingested_at
            ),
            CLICK_QUARANTINE: click_files.to_raw_clicks(
                lines.filter("NOT is_event"), ingested_at
            ),
            CLICK_HISTORY: _build_load_history(lines),
        }
        writes = [
            partial(warehouse.table(name).draft, df) for name, df in outputs.items()
        ]
        drafts = dict(zip(outputs, run_concurrently(warehouse.spark, writes)))
    finally:
        lines.unpersist()
    raw.append_draft(
        drafts.pop(RAW_CLICKSTREAM), RAW_TABLES[RAW_CLICKSTREAM], progress=drafts
    )
    _sync_load_history(warehouse)


def _load_status(loaded_count: Column, error_count: Column) -> Column:
    loaded_status = when(error_count > 0, "partial").otherwise("loaded")
    return (
        when(loaded_count > 0, loaded_status)
        .when(error_count > 0, "failed")
        .otherwise("empty")
    )


def _build_load_history(lines: DataFrame) -> DataFrame:
    error_row = when(~col("is_event"), col(ROW_NUMBER))
    return lines.groupBy(FILE_COLUMNS).agg(
        count(ROW_NUMBER).alias("rows_parsed"),
        count_if("is_event").alias("rows_loaded"),
        count(error_row).alias("error_count"),
        F.min(error_row).alias("first_error_row"),
        _load_status(count_if("is_event"), count(error_row)).alias("load_status"),
        F.max("ingested_at").alias("loaded_at"),
    )


def _build_backfill_report(
    input_files: DataFrame, history: Table, version_before: int
) -> DataFrame:
    new_entries = (
        history.changed_since(version_before) if version_before else history.read()
    )
    file_names = input_files.select("file_name", lit(True).alias("is_offered"))
    entries = file_names.unionByName(
        history.read_near(file_names), allowMissingColumns=True
    ).unionByName(
        new_entries.selectExpr("file_name", "rows_loaded AS rows_added"),
        allowMissingColumns=True,
    )
    file_stats = entries.groupBy("file_name").agg(
        bool_or("is_offered").alias("is_offered"),
        sum_or_zero("rows_added").alias("rows_added"),
        zeroifnull(max_by("error_count", "loaded_at")).alias("errors"),
        sum_or_zero("rows_loaded").alias("rows_in_table"),
    )
    already_loaded = col("rows_in_table") > col("rows_added")
    status = _load_status(col("rows_added"), col("errors"))
    return file_stats.filter("is_offered").select(
        "file_name",
        when(already_loaded, "skipped").otherwise(status).alias("load_status"),
        "rows_added",
        when(already_loaded, 0).otherwise(col("errors")).alias("rows_quarantined"),
        "rows_in_table",
    )
