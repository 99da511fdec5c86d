"""Tests for large, modified and multi-line click files. The malformed lines are synthetic."""

import json
from datetime import timedelta

from pyspark.sql.functions import spark_partition_id

from storefront.plans import click_load
from storefront.quality.stalls import detect_feed_stalls, is_stalled
from storefront.sources.click_files import list_click_folder, read_listed_lines
from storefront.sources.json_objects import read_listed_objects
from storefront.sources.warehouse import Table
from tests.helpers import (
    START,
    make_click_json,
    make_raw_df,
    collect_rows,
    settings,
    write_files,
)

ROW_COLUMNS = ("metadata_file_row_number", "event_data")


def test_large_file_row_numbers_are_sequential_across_partitions(spark, tmp_path):
    lines = [make_click_json(i, "a", i) for i in range(300)]
    folder = write_files(tmp_path, {"sub dir/big+1%.json": "\n \n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_listed_lines(list_click_folder(spark, folder), folder).dropna()
        rows = collect_rows(lines_df, *ROW_COLUMNS, "file_name", spark_partition_id())
    assert sorted(row[:2] for row in rows) == list(enumerate(lines, 1))
    assert {row[2] for row in rows} == {"sub dir/big+1%.json"}
    assert len({row[3] for row in rows}) > 5


def test_empty_and_failed_files_are_reloaded_after_modification(
    warehouse, tmp_path, monkeypatch
):
    folder = write_files(tmp_path / "in", {"a.json": "", "b.json": '{"id": '})
    click_load.load_click_folder(folder, warehouse)
    write_files(
        folder,
        {"a.json": make_click_json(1, "a", 0), "b.json": make_click_json(2, "a", 0)},
    )
    original_scan, scanned_tables = Table._scan, set()

    def scan_spy(table, *args, **kwargs):
        scanned_tables.add(table.location.rpartition("/")[2])
        return original_scan(table, *args, **kwargs)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    click_load.load_click_folder(folder, warehouse)
    assert scanned_tables == {click_load.CLICK_HISTORY}
    history_df = warehouse.read(click_load.CLICK_HISTORY).orderBy(
        "file_name", "loaded_at"
    )
    assert [row.load_status for row in history_df.collect()] == [
        "empty",
        "loaded",
        "failed",
        "loaded",
    ]


def test_loads_multiline_json_objects_regardless_of_indentation(warehouse, tmp_path):
    pretty_json = json.dumps(
        {"id": 1, "uri": '} {"', "items": [{"n": n} for n in range(40)]}, indent=2
    )
    records = [
        (pretty_json, True),
        ('{"id": 2,', False),
        (' {"id":\r\n\n 3, "city": NaN\n}\r', True),
        ('{"id":', False),
        ("4} and more", False),
        ('{"id": Infinity}', False),
        ("[", False),
        ("{}", True),
        ('{"cut": "off', False),
    ]
    body = "\n\n".join(text for text, _ in records)
    folder = write_files(tmp_path / "in", {"a.json": body, "empty.json": ""})
    for _ in range(2):
        click_load.backfill_folder(folder, warehouse, read_listed_objects)
    for table, expect_valid in (
        ("raw_clickstream", True),
        (click_load.CLICK_QUARANTINE, False),
    ):
        expected = [
            (n, text)
            for n, (text, is_valid) in enumerate(records, 1)
            if is_valid == expect_valid
        ]
        assert sorted(collect_rows(warehouse.read(table), *ROW_COLUMNS)) == expected
    assert warehouse.read(click_load.CLICK_HISTORY).count() == 2


def test_detects_stall_when_ingestion_gap_exceeds_threshold(spark):
    def make_timestamp(offset_seconds):
        return START + timedelta(seconds=offset_seconds)

    # (ingestion time, event time) in seconds from START. The last load is later than `now`.
    loads = [
        (10, 3610),
        (3610, None),
        (7210.5, 3611),
        (7210.5, 7210),
        (7300, 9000),
        (99999, 9001),
    ]
    rows = [
        {
            "ingested_at": make_timestamp(load_time),
            "event_data": make_click_json(1, "a", event_time),
        }
        for load_time, event_time in loads
    ]
    raw_df = make_raw_df(spark, "raw_clickstream", rows)
    stalls_df = detect_feed_stalls(raw_df, now=make_timestamp(20_000))
    assert sorted(collect_rows(stalls_df)) == [
        (make_timestamp(3610), make_timestamp(7210.5), 3600, 2),
        (make_timestamp(7300), None, 12_700, 1),
    ]
    assert is_stalled(stalls_df) and not is_stalled(
        detect_feed_stalls(raw_df, now=make_timestamp(10_900))
    )
