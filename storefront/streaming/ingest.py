"""Continuous ingestion of JSON click files."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storefront.plans.click_load import (
    load_click_files,
    load_click_folder,
    load_file_lines,
)
from storefront.plans.session_repair import refresh_journey
from storefront.sources.click_files import add_line_numbers, stream_click_folder
from storefront.sources.schemas import RAW_CLICKSTREAM
from storefront.sources.scratch import scratch_scope
from storefront.sources.splits import with_split_metadata
from storefront.sources.warehouse import Warehouse
from storefront.streaming.runner import run_stream

SWEEP_INTERVAL = timedelta(minutes=10)


def ingest_clicks(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load a stream of click files into the raw click table, exactly once per file.

    Each JSON object is stored intact with its file name, row number and load time. Other lines are
    quarantined without failing the load. Every file is recorded in the load history.
    """

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        load_click_files(batch_df, warehouse)

    return run_stream(files, warehouse.table(RAW_CLICKSTREAM), apply_batch, every)


def ingest_click_folder(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    sweep_interval: timedelta = SWEEP_INTERVAL,
) -> StreamingQuery:
    """Ingest a folder of JSON files, continuously or until all available files are loaded.

    The file source emits no rows for zero-byte files and only tracks one day of file names. A
    *sweep* reconciles the folder with the load history to pick up empty and very late files. An
    ``availableNow`` run ends with a sweep. A continuous run sweeps on its first batch, on any batch
    of only empty files, and on the first batch after each ``sweep_interval``.
    """
    next_sweep = time.monotonic()

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal next_sweep
        batch_df.persist()
        try:
            load_file_lines(add_line_numbers(batch_df, folder), warehouse)
            if every and (time.monotonic() >= next_sweep or batch_df.isEmpty()):
                load_click_folder(folder, warehouse)
                next_sweep = time.monotonic() + sweep_interval.total_seconds()
        finally:
            batch_df.unpersist()

    stream_df = with_split_metadata(stream_click_folder(warehouse.spark, folder))
    query = run_stream(stream_df, warehouse.table(RAW_CLICKSTREAM), apply_batch, every)
    if not every:
        with scratch_scope(warehouse.spark):
            load_click_folder(folder, warehouse)
    return query


def update_journey(
    files: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest the available click files, then refresh the journey table."""
    ingest_clicks(files, warehouse)
    return refresh_journey(warehouse, users)


def update_journey_from_folder(
    folder: str, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest a folder of JSON click files, then refresh the journey table."""
    ingest_click_folder(folder, warehouse)
    return refresh_journey(warehouse, users)
