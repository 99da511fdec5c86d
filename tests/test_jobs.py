"""Tests for batch job entry points, recovery after interruption and idempotent reruns."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from storefront.models.catalog import Models
from storefront.models.sessions import fct_clickstream_sessions, sessionize
from storefront.models.staging import click_events, stg_users
from storefront.plans import (
    click_load,
    event_feeds,
    incremental,
    landing,
    refresh,
    session_repair,
)
from storefront.quality import data_tests
from storefront.quality.time_texts import UnreadableTimeError
from storefront.sources.publication import Publication
from storefront.sources.schemas import LINE_KEY
from storefront.sources.warehouse import RowCountMismatchError, Table, Warehouse
from tests.helpers import (
    assert_matches_sql_spec,
    assert_same_rows,
    make_click_json,
    make_click_file_rows,
    make_click_rows,
    make_raw_df,
    make_csv_record_rows,
    collect_rows,
    stop_before_publishing,
    write_files,
    write_tables,
)

# The malformed lines in these files are synthetic test data.
CLICK_FILES = {
    "good.json": f"{make_click_json(1, 'a', 0)}\n \n{make_click_json(2, 'a', 5)}\n",
    "partial.json": f'{{"id": 3, "cut\n{make_click_json(4, "a", 9)}',
    "failed.json": "timed out",
    "blank.json": "\n",
    "empty.json": "",
}


def make_click_files_df(spark, files):
    return make_raw_df(spark, "click_files", make_click_file_rows(files))


def make_order_items_export_df(spark, *records):
    return make_raw_df(
        spark,
        "csv_records",
        make_csv_record_rows({"raw/order_items/a.csv": ["id", *records]}),
    )


def test_platform_resumes_after_interruption(
    spark, data_root, waiting_folders, warehouse
):
    with stop_before_publishing("fct_daily_sales"):
        refresh.run_platform_on_folders(*waiting_folders, warehouse)
    run = refresh.run_platform_on_folders(*waiting_folders, warehouse)

    data_dir = data_root / "sf0.001"
    assert_matches_sql_spec(run.report(), "end_to_end_refresh", data_dir)
    assert_matches_sql_spec(
        spark.table("int_customer_orders"), "customer_value_from_csv", data_dir
    )
    reopened_models = refresh.open_models(Warehouse(spark, warehouse.location))
    margins = reopened_models["fct_logistics_optimization"]
    assert_matches_sql_spec(margins, "logistics_margin_from_csv", data_dir)
    assert warehouse.read(refresh.TEST_RESULTS).count() == 20


def test_strict_mode_fails_before_writing(spark, warehouse, tmp_path):
    orders = [{"created_at": "2024-01-01", "shipped_at": "2024-02-30"}]
    models = Models.from_folder(
        spark, write_tables(tmp_path / "raw", raw_orders=orders)
    )
    with pytest.raises(UnreadableTimeError, match="raw_orders.shipped_at has 1"):
        refresh.full_refresh(models, warehouse, strict=True)
    assert not warehouse.table("dim_customers").exists


def test_data_tests_report_failures_and_failing_rows(spark, tmp_path):
    users = [
        {"id": 1, "email": ""},
        {"id": None, "email": None},
        {"id": None, "email": " "},
    ]
    models = Models.from_folder(spark, write_tables(tmp_path, raw_users=users))
    unique_test = data_tests.Unique("stg_users", "user_id")
    not_null_test = data_tests.NotNull("stg_users", "email")
    assert data_tests.run_tests(models, [unique_test]).passed
    outcome = data_tests.run_tests(models, [not_null_test, unique_test])
    assert not outcome.passed
    assert collect_rows(outcome.results, "test_name", "failures") == [
        ("not_null", 1),
        ("unique", 0),
    ]
    assert collect_rows(outcome.failing_rows(not_null_test), "user_id", "email") == [
        (None, None)
    ]


def test_backfill_reports_file_status_and_is_idempotent(spark, warehouse, tmp_path):
    click_load.load_click_files(
        make_click_files_df(spark, {"known.json": make_click_json(9, "k", 0)}),
        warehouse,
    )
    input_dir = write_files(
        tmp_path / "in", {**CLICK_FILES, "known.json": "changed\nsince"}
    )
    assert_same_rows(
        collect_rows(click_load.backfill_folder(input_dir, warehouse)),
        [
            ("good.json", "loaded", 2, 0, 2),
            ("partial.json", "partial", 1, 1, 1),
            ("failed.json", "failed", 0, 1, 0),
            ("blank.json", "empty", 0, 0, 0),
            ("empty.json", "empty", 0, 0, 0),
            ("known.json", "skipped", 0, 0, 1),
        ],
    )
    version = warehouse.table("raw_clickstream").version
    click_load.backfill_folder(input_dir, warehouse)
    assert warehouse.table("raw_clickstream").version == version
    assert warehouse.read(click_load.CLICK_QUARANTINE).count() == 2


@pytest.mark.parametrize(
    "table", ["raw_clickstream", click_load.CLICK_QUARANTINE, click_load.CLICK_HISTORY]
)
def test_retried_click_load_ingests_lines_exactly_once(spark, warehouse, table):
    files = make_click_files_df(spark, CLICK_FILES)
    with stop_before_publishing(table):
        click_load.load_click_files(files, warehouse)
    click_load.load_click_files(files.union(files), warehouse)

    def collect_line_keys(table_name):
        return sorted(collect_rows(warehouse.read(table_name), *LINE_KEY))

    assert collect_line_keys("raw_clickstream") == [
        ("good.json", 1),
        ("good.json", 2),
        ("partial.json", 2),
    ]
    assert collect_line_keys(click_load.CLICK_QUARANTINE) == [
        ("failed.json", 1),
        ("partial.json", 1),
    ]
    history = collect_rows(
        warehouse.read(click_load.CLICK_HISTORY), "file_name", "file_bytes"
    )
    assert_same_rows(history, [(name, len(body)) for name, body in CLICK_FILES.items()])


def test_compaction_preserves_rows_and_enables_pruning_by_day(spark, warehouse):
    clicks = make_raw_df(
        spark,
        "raw_clickstream",
        make_click_rows(["no JSON", make_click_json(1, "a", 0)] * 800),
    )
    second_day_clicks = clicks.filter("day(ingested_at) = 2")
    warehouse.store("raw_clickstream", clicks.repartition(20))
    click_load.compact_clicks(warehouse)

    compacted = warehouse.read("raw_clickstream")
    assert_same_rows(collect_rows(compacted), collect_rows(clicks))
    assert len(compacted.inputFiles()) == 2
    assert (
        len(
            click_load.read_clicks_ingested_on(warehouse, date(2024, 6, 2)).inputFiles()
        )
        == 1
    )
    assert click_load.read_clicks_ingested_on(warehouse, date(2024, 6, 3)).isEmpty()

    warehouse.table("raw_clickstream").append(clicks)
    result = click_load.read_clicks_ingested_on(warehouse, date(2024, 6, 2))
    assert_same_rows(collect_rows(result), collect_rows(second_day_clicks) * 2)


def test_compaction_rewrites_only_loads_since_last_compaction(spark, warehouse):
    click_load.load_click_files(
        make_click_files_df(spark, {"old.json": make_click_json(1, "a", 0)}), warehouse
    )
    click_load.compact_clicks(warehouse)
    old_files = set(warehouse.read("raw_clickstream").inputFiles())
    click_load.load_click_files(make_click_files_df(spark, CLICK_FILES), warehouse)
    loaded_rows = collect_rows(warehouse.read("raw_clickstream"))

    for _ in range(2):
        click_load.compact_clicks(warehouse)
    table = warehouse.table("raw_clickstream")
    assert table.version == 4
    assert old_files < set(table.read().inputFiles())
    assert_same_rows(collect_rows(table.read()), loaded_rows)


def test_compaction_does_not_publish_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    warehouse.store(
        "raw_clickstream",
        make_raw_df(spark, "raw_clickstream", make_click_rows(["a", "b"])),
    )
    original_draft = Table.draft

    def write_incomplete_draft(table, df, *args, **kwargs):
        return original_draft(table, df.limit(1), *args, **kwargs)

    monkeypatch.setattr(Table, "draft", write_incomplete_draft)
    with pytest.raises(RowCountMismatchError):
        click_load.compact_clicks(warehouse)
    assert warehouse.read("raw_clickstream").count() == 2


@pytest.mark.parametrize("compacted_meanwhile", [False, True])
def test_repaired_sessions_match_full_rebuild(spark, warehouse, compacted_meanwhile):
    old_lines = [
        make_click_json(1, "a", 0),
        make_click_json(2, "a", 3000),
        make_click_json(3, "a", 9000),
        make_click_json(4, "a", None),
    ]
    old_lines += [make_click_json(5, "b", 0), make_click_json(6, None, 60)]
    late_lines = [make_click_json(7, "a", 1500), make_click_json(8, None, 0)]
    click_load.load_click_files(
        make_click_files_df(spark, {"old.json": "\n".join(old_lines)}), warehouse
    )
    session_repair.refresh_sessions(warehouse)
    click_load.load_click_files(
        make_click_files_df(spark, {"late.json": "\n".join(late_lines)}), warehouse
    )
    if compacted_meanwhile:
        click_load.compact_clicks(warehouse)
    with stop_before_publishing(session_repair.SESSIONS):
        session_repair.refresh_sessions(warehouse)

    changes = session_repair.refresh_sessions(warehouse).orderBy("event_id")
    assert collect_rows(
        changes, "event_id", "old_session_id", "new_session_id", "change_kind"
    ) == [
        (2, "a-2", "a-1", "renumbered"),
        (3, "a-3", "a-2", "renumbered"),
        (4, "a-3", "a-2", "renumbered"),
        (7, None, "a-1", "added"),
        (8, None, None, "added"),
    ]
    assert session_repair.refresh_sessions(warehouse).count() == 0
    rebuilt = sessionize(click_events(warehouse.read("raw_clickstream")))
    assert_same_rows(
        collect_rows(warehouse.read(session_repair.SESSIONS)), collect_rows(rebuilt)
    )


def test_repair_continues_numbering_from_unaffected_sessions(
    spark, warehouse, any_size
):
    stored_times = [0, 4000, 8000, 8000, None]
    new_times = {
        "tie": 8000,
        "joins": 9000,
        "opens": 12000,
        "undated": None,
        None: 6100,
    }
    old_lines = [
        make_click_json(n, visitor, time)
        for visitor in new_times
        for n, time in enumerate(stored_times)
    ]
    new_lines = [
        make_click_json(-1, visitor, time) for visitor, time in new_times.items()
    ]
    for name, lines in (("old.json", old_lines), ("new.json", new_lines)):
        click_load.load_click_files(
            make_click_files_df(spark, {name: "\n".join(lines)}), warehouse
        )
        session_repair.refresh_sessions(warehouse)

    rebuilt = sessionize(click_events(warehouse.read("raw_clickstream")))
    assert_same_rows(
        collect_rows(warehouse.read(session_repair.SESSIONS)), collect_rows(rebuilt)
    )


def test_upserting_export_moves_revenue_between_days(spark, warehouse):
    first_day, second_day = "2024-01-01", "2024-01-02"
    items = [
        {"id": item_id, "created_at": day, "status": "Complete", "sale_price": 1.0}
        for item_id, day in [
            (1, first_day),
            (1, first_day),
            (2, second_day),
            (None, second_day),
            (3, None),
        ]
    ]
    warehouse.store("raw_order_items", make_raw_df(spark, "raw_order_items", items))
    incremental.refresh_revenue(warehouse)
    export = make_order_items_export_df(
        spark,
        "1,,,,,Complete,2024-01-09,,,,99",
        "1,,,,,Complete,2024-01-03,,,,5",
        "4,,,,,Complete,,,,,7",
        ",,,,,Complete,2024-01-02,,,,9",
    )

    actions = incremental.upsert_order_items(export, warehouse)
    assert_same_rows(collect_rows(actions), [(1, "replaced"), (4, "inserted")])
    with stop_before_publishing(incremental.REVENUE):
        incremental.refresh_revenue(warehouse)
    for _ in range(2):
        incremental.upsert_order_items(export, warehouse)
        revenue = incremental.refresh_revenue(warehouse)
        assert_same_rows(
            collect_rows(revenue, F.day("report_date"), "gross_revenue", "refreshed"),
            [(2, 2.0, False), (3, 5.0, True), (None, 8.0, True)],
        )
    assert warehouse.read("raw_order_items").count() == 5
    assert collect_rows(warehouse.read(landing.CSV_QUARANTINE), "reason") == [
        ("missing_id",)
    ]


def test_successive_upserts_refresh_only_affected_day(spark, warehouse):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(40)]
    items = [{"id": i, "created_at": str(day)} for i, day in enumerate(days)]
    warehouse.store("raw_order_items", make_raw_df(spark, "raw_order_items", items))
    incremental.refresh_revenue(warehouse)
    table = warehouse.table("raw_order_items")
    for i, day in enumerate(days):
        sold_item = {**items[i], "status": "Complete", "sale_price": 5.0}
        table.upsert(make_raw_df(spark, "raw_order_items", [sold_item]), ["id"])
        if i == 3:
            table.compact()
        refreshed = incremental.refresh_revenue(warehouse).filter("refreshed")
        assert collect_rows(refreshed, to_date("report_date"), "gross_revenue") == [
            (day, 5.0)
        ]

    assert len(table.manifest.upserts) < 10
    version = warehouse.table(incremental.REVENUE).version
    assert (
        collect_rows(incremental.refresh_revenue(warehouse), "refreshed")
        == [(False,)] * 40
    )
    assert warehouse.table(incremental.REVENUE).version == version


def test_upsert_replaces_only_quarantined_records_from_same_files(spark, warehouse):
    def upsert_and_collect_quarantine(name, record):
        rows = make_csv_record_rows({f"raw/order_items/{name}.csv": ["id", record]})
        incremental.upsert_order_items(
            make_raw_df(spark, "csv_records", rows), warehouse
        )
        return collect_rows(warehouse.read(landing.CSV_QUARANTINE), "record_text")

    assert upsert_and_collect_quarantine("a", "bad") == [("bad",)]
    assert upsert_and_collect_quarantine("b", "1,,,,,,,,,,") == [("bad",)]
    assert upsert_and_collect_quarantine("a", "2,,,,,,,,,,") == []


def test_journey_refresh_writes_only_changed_rows(spark, warehouse):
    def refresh_and_verify(email):
        users = stg_users(
            make_raw_df(spark, "raw_users", [{"id": 1, "email": email}] * 2)
        )
        journey = session_repair.refresh_journey(warehouse, users)
        rebuilt = sessionize(click_events(warehouse.read("raw_clickstream")))
        assert_same_rows(
            collect_rows(journey),
            collect_rows(fct_clickstream_sessions(rebuilt, users)),
        )
        return warehouse.table(session_repair.JOURNEY)

    old_lines = [
        make_click_json(1, visitor, 5000, user_id=1)
        for visitor in ("a", "a", "b", None)
    ]
    click_load.load_click_files(
        make_click_files_df(spark, {"old.json": "\n".join(old_lines)}), warehouse
    )
    refresh_and_verify("old@shop.example")
    click_load.load_click_files(
        make_click_files_df(spark, {"late.json": make_click_json(2, "a", 0)}), warehouse
    )
    changes = refresh_and_verify("old@shop.example").changed_since(1)
    assert set(collect_rows(changes, "enhanced_session_id")) == {("a-1",), ("a-2",)}
    assert refresh_and_verify("old@shop.example").version == 2
    assert warehouse.table(session_repair.SESSIONS).version == 2
    assert refresh_and_verify("new@shop.example").version == 3


def test_journey_refresh_replaces_only_rows_of_changed_customers(
    spark, warehouse, any_size
):
    def make_users_df(accounts):
        rows = [{"id": user, "email": email} for user, email in accounts]
        return stg_users(make_raw_df(spark, "raw_users", rows))

    def refresh_and_get_changed_event_ids(*accounts):
        users = make_users_df(accounts)
        version = warehouse.table(session_repair.JOURNEY).version
        journey = session_repair.refresh_journey(warehouse, users)
        rebuilt = sessionize(click_events(warehouse.read("raw_clickstream")))
        assert_same_rows(
            collect_rows(journey),
            collect_rows(fct_clickstream_sessions(rebuilt, users)),
        )
        changes = warehouse.table(session_repair.JOURNEY).changed_since(version)
        return {row.event_id for row in changes.collect()}

    lines = [
        make_click_json(user, f"visitor{user}", 0, user_id=user)
        for user in (1, 2, 3, None)
    ]
    click_load.load_click_files(
        make_click_files_df(spark, {"all.json": "\n".join(lines)}), warehouse
    )
    session_repair.refresh_journey(warehouse, make_users_df([(1, "a"), (2, "b")]))
    assert (
        refresh_and_get_changed_event_ids(
            (1, "a"), (2, "b"), (9, "never seen"), (None, "no id")
        )
        == set()
    )
    assert refresh_and_get_changed_event_ids((1, "a"), (2, "changed"), (3, "new")) == {
        2,
        3,
    }

    accounts_with_duplicate_and_deletion = [(1, "a"), (1, "a"), (3, "new")]
    with stop_before_publishing(session_repair.JOURNEY):
        session_repair.refresh_journey(
            warehouse, make_users_df(accounts_with_duplicate_and_deletion)
        )
    assert refresh_and_get_changed_event_ids(*accounts_with_duplicate_and_deletion) == {
        1,
        2,
    }


def test_exported_events_can_be_reingested(spark, warehouse, tmp_path):
    sessions = {1: "gäst.店/😀 1", 2: " \t", 3: None, None: ""}
    events = [
        {"id": n, "session_id": s, "user_id": float("nan")} for n, s in sessions.items()
    ]
    export = Publication(spark, str(tmp_path / "export"))
    for _ in range(2):
        exported = event_feeds.export_events(
            make_raw_df(spark, "raw_events", events), export
        )

    sanitized_ids = dict(collect_rows(exported, "id", "safe_session_id"))
    assert sanitized_ids == {
        1: "gäst_店___1",
        2: "unknown_2",
        3: "unknown_3",
        None: "unknown_",
    }
    click_load.backfill_folder(export.location, warehouse)
    ingested = warehouse.read("raw_clickstream")
    assert ingested.count() == len(events)
    assert all('"user_id":null' in row.event_data for row in ingested.collect())
    assert (
        dict(collect_rows(click_events(ingested), "event_id", "raw_session_id"))
        == sessions
    )
