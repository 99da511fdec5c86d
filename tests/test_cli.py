"""End-to-end CLI tests against a warehouse loaded from CSV and JSON files on disk."""

import pytest

from storefront import cli
from storefront.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql_spec, assert_same_rows, collect_rows


def cli_succeeds(*args):
    return cli.main([str(arg) for arg in args]) == 0


@pytest.fixture(scope="module")
def filled(spark, waiting_folders, tmp_path_factory):
    csv_folder, click_folder = waiting_folders
    location = tmp_path_factory.mktemp("warehouse")
    assert cli_succeeds("load-csv", csv_folder, location)
    assert cli_succeeds("journey", click_folder, location)
    return Warehouse(spark, str(location))


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) > 100 FROM FCT_CLICKSTREAM_SESSIONS",
        "SELECT count(*) > 0 FROM raw_orders JOIN raw_users ON user_id = id",
        "SELECT count(payload['ip_address']) > 100 FROM click_payloads",
    ],
)
def test_sql_reads_models_and_raw_tables(filled, capsys, statement):
    assert cli_succeeds("sql", filled.location, statement)
    assert "true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("stg_orders", "created_at_ts: timestamp_ntz"),
        ("csv_quarantine", "reason: string"),
    ],
)
def test_show_prints_schema_of_models_and_stored_tables(filled, capsys, table, column):
    assert cli_succeeds("show", filled.location, table, "--rows", 3)
    assert column in capsys.readouterr().out


def test_failing_data_tests_return_nonzero_exit_code(filled):
    assert cli.main(["test", filled.location]) == 1


@pytest.mark.parametrize("command", ["show", "compact"])
def test_rejects_unknown_table(filled, capsys, command):
    assert cli.main([command, filled.location, "raw_clicks"]) == 2
    assert "No table at" in capsys.readouterr().err


def test_load_csv_from_wrong_folder_preserves_existing_tables(filled, waiting_folders):
    _, click_folder = waiting_folders
    assert cli.main(["load-csv", click_folder, filled.location]) == 2
    assert not filled.read("raw_users").isEmpty()


def test_build_mart_loads_only_required_datasets(data_root, waiting_folders, warehouse):
    assert cli_succeeds(
        "build-mart", "customers", waiting_folders[0], warehouse.location
    )
    customer_value_df = warehouse.read("int_customer_orders")
    assert_matches_sql_spec(
        customer_value_df, "customer_value_from_csv", data_root / "sf0.001"
    )
    assert not warehouse.table("raw_events").exists


def test_report_reads_from_and_writes_to_warehouse(filled):
    assert cli_succeeds("report", filled.location, "session_summary")
    event_counts_df = (
        filled.read("fct_clickstream_sessions").groupBy("enhanced_session_id").count()
    )
    summaries = collect_rows(
        filled.read("session_summary"), "enhanced_session_id", "event_count"
    )
    assert_same_rows(summaries, collect_rows(event_counts_df.dropna()))


def test_streaming_sessions_match_stored_sessions(filled, waiting_folders):
    assert cli_succeeds(
        "track-clicks", "live_session_events", waiting_folders[1], filled.location
    )
    columns = (
        "metadata_filename",
        "metadata_file_row_number",
        "event_ts",
        "enhanced_session_id",
    )
    expected_df = filled.read("sessionized_clicks").select(*columns).dropna()
    assert_same_rows(
        collect_rows(filled.read("live_session_events"), *columns),
        collect_rows(expected_df),
    )


def test_track_commands_stream_order_items_from_folder(data_root, warehouse):
    data_dir = data_root / "sf0.001"
    assert cli_succeeds("track-customers", data_dir, warehouse.location)
    assert cli_succeeds("track-margins", data_dir, warehouse.location)
    customer_value_df = warehouse.read("live_customer_value").drop("cents")
    assert_matches_sql_spec(customer_value_df, "stream_customer_value", data_dir)
    assert_matches_sql_spec(
        warehouse.read("margin_alerts"), "stream_margin_alerts", data_dir
    )


def test_compact_prints_superseded_folders(filled, capsys):
    table = filled.table("raw_clickstream")
    superseded_folders = [
        f"{table.location}/{folder}" for folder in table.manifest.folders
    ]
    assert cli_succeeds("compact", filled.location, "raw_clickstream")
    assert capsys.readouterr().out.split() == superseded_folders
    assert cli_succeeds("superseded", filled.location)
    assert set(superseded_folders) <= set(capsys.readouterr().out.split())


def test_exported_events_can_be_ingested(filled, warehouse, tmp_path, capsys):
    assert cli_succeeds("export-events", filled.location, tmp_path / "export")
    assert cli_succeeds(
        "ingest-clicks", capsys.readouterr().out.strip(), warehouse.location
    )
    assert (
        warehouse.read("raw_clickstream").count()
        == filled.read("raw_events").count()
        > 0
    )


def test_rows_option_limits_only_the_preview(filled, waiting_folders, capsys):
    assert cli_succeeds(
        "sql", filled.location, "SELECT id, id FROM raw_users", "--rows", 1
    )
    assert filled.read("sql_result").count() == filled.read("raw_users").count() > 1
    assert filled.read("csv_load_report").count() > 1
    capsys.readouterr()
    assert cli_succeeds("profile", waiting_folders[0], "--recursive", "--rows", 1)
    assert len(capsys.readouterr().out.splitlines()) > 50


def test_reports_persist_allocation_plan_sketches_and_model(filled):
    for report in ("stock_allocation", "approx_active_visitors", "return_risk"):
        assert cli_succeeds("report", filled.location, report)
    assert (
        filled.table("stock_allocation_plan").exists
        and filled.table("daily_sketches").exists
    )
    assert cli_succeeds("score", filled.location, "return_model")
    scores_df = filled.read("return_model_scores").filter(
        "return_probability BETWEEN 0 AND 1"
    )
    assert scores_df.count() == filled.read("raw_order_items").count()
    assert cli.main(["score", filled.location, "purchase_model"]) == 2


def test_stalled_feed_has_no_recent_loads_and_fails_freshness_check(filled):
    assert cli_succeeds("audit", filled.location) and cli_succeeds(
        "check-feed", filled.location
    )
    assert (
        filled.read("recent_click_loads").count()
        == filled.read("click_load_history").count()
    )
    assert cli_succeeds("audit", filled.location, "--now", "2100-01-01")
    assert filled.read("recent_click_loads").isEmpty()
    assert (
        cli.main(
            ["check-feed", filled.location, "--now", "2100-01-01", "--hours", "999"]
        )
        == 1
    )


def test_published_models_are_readable_as_plain_parquet(spark, filled, tmp_path):
    assert cli_succeeds("publish", filled.location, tmp_path)
    published_df = spark.newSession().sql(
        f"SELECT * FROM parquet.`{tmp_path}/dim_customers`"
    )
    assert published_df.count() == filled.read("raw_users").count()
