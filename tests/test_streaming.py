"""Test that streaming results match batch results despite out-of-order input and restarts."""

import os
import random

import pytest

from storefront.models.catalog import Models
from storefront.plans import click_load
from storefront.sources.raw import stream_raw
from storefront.streaming import clicks, ingest, orders, sessions
from tests.helpers import (
    append_rows,
    assert_matches_sql_spec,
    timestamp_at,
    make_click_json,
    make_click_file_rows,
    make_click_rows,
    collect_rows,
    stop_before_publishing,
    write_files,
    write_tables,
)


def generate_shuffled_clicks():
    """Generate clicks with coarse timestamps, so ties and gaps near 30 minutes are common."""
    rng = random.Random(6)

    def random_offset_seconds():
        return rng.randrange(60) * 900 + rng.choice([0, 0, 0.5, 1])

    payloads = [
        make_click_json(
            rng.choice([None, *range(90)]),
            rng.choice(["crawler", "crawler", "a", "b", "c", "", None]),
            rng.choice([None, *[random_offset_seconds()] * 20]),
            rng.choice(["cart", "cart", "purchase", "home", None]),
            user_id=rng.choice([1.0, "", None]),
        )
        for _ in range(180)
    ]
    return rng.sample(make_click_rows([*payloads, "no JSON"]), 181)


def generate_shuffled_items():
    rng = random.Random(8)
    return [
        {
            "id": rng.randrange(80),
            "order_id": rng.choice([None, *range(12)]),
            "user_id": rng.choice([None, 1, 1, *range(1, 12)]),
            "inventory_item_id": rng.choice([1, 1, 2, None]),
            "status": rng.choice(["Complete", "Complete", "Shipped", "Returned", None]),
            "created_at": rng.choice(["n/a", timestamp_at(rng.randrange(10**6))]),
            "sale_price": rng.choice([None, -20.0, 0.1, 33.3, 166.7]),
        }
        for _ in range(120)
    ]


def run_batches_with_restart(spark, data_dir, source, rows, job, stop_at):
    """Process rows in three batches, interrupting the second before its commit and retrying it."""
    for batch_index in range(3):
        append_rows(data_dir, source, rows[batch_index::3])
        if batch_index == 1:
            with stop_before_publishing(stop_at):
                job(stream_raw(spark, data_dir, source))
        job(stream_raw(spark, data_dir, source))


@pytest.fixture
def feed_clicks(spark, warehouse, tmp_path):
    def run(job, stop_at):
        data_dir = write_tables(tmp_path / "raw")
        rows = generate_shuffled_clicks()
        run_batches_with_restart(
            spark,
            data_dir,
            "raw_clickstream",
            rows,
            lambda df: job(df, warehouse),
            stop_at,
        )
        return data_dir

    return run


@pytest.mark.parametrize("stop_at", [sessions.LIVE_EVENTS, sessions.LIVE_SESSIONS])
def test_live_session_ids_converge_to_batch_result(warehouse, feed_clicks, stop_at):
    data_dir = feed_clicks(sessions.track_live_sessions, stop_at)
    result_df = warehouse.read(sessions.LIVE_EVENTS).drop("out_of_order", "session_no")
    assert_matches_sql_spec(result_df, "stream_live_sessions", data_dir)


def test_late_event_is_flagged_and_merges_two_sessions(spark, warehouse, tmp_path):
    def process_and_collect(name, *payloads):
        append_rows(tmp_path, "raw_clickstream", make_click_rows(payloads, name))
        sessions.track_live_sessions(
            stream_raw(spark, str(tmp_path), "raw_clickstream"), warehouse
        )
        events_df = warehouse.read(sessions.LIVE_EVENTS).orderBy("event_id")
        return collect_rows(events_df, "enhanced_session_id", "out_of_order")

    on_time = process_and_collect(
        "first", make_click_json(1, "a", 0), make_click_json(2, "a", 3600)
    )
    assert on_time == [("a-1", False), ("a-2", False)]
    merged = process_and_collect("late", make_click_json(3, "a", 1800))
    assert merged == [("a-1", False), ("a-1", False), ("a-1", True)]


def test_session_windows_merge_across_batches(warehouse, feed_clicks):
    data_dir = feed_clicks(sessions.track_session_windows, sessions.SESSION_WINDOWS)
    result_df = warehouse.read(sessions.SESSION_WINDOWS).drop("session_no")
    assert_matches_sql_spec(result_df, "stream_session_windows", data_dir)


def test_deduplication_keeps_earliest_ingested_event_in_any_read_order(
    warehouse, feed_clicks
):
    data_dir = feed_clicks(clicks.deduplicate_events, clicks.DISTINCT_EVENTS)
    result_df = warehouse.read(clicks.DISTINCT_EVENTS).drop("identity")
    assert_matches_sql_spec(result_df, "stream_event_dedup", data_dir)


def test_hourly_counts_include_late_events(warehouse, feed_clicks):
    data_dir = feed_clicks(clicks.track_hourly_traffic, clicks.HOURLY_TRAFFIC)
    assert_matches_sql_spec(
        warehouse.read(clicks.HOURLY_TRAFFIC), "stream_hourly_traffic", data_dir
    )


def test_carts_join_to_purchases_across_batches(warehouse, feed_clicks, any_size):
    data_dir = feed_clicks(clicks.match_carts, clicks.CHECKOUT_EVENTS)
    assert_matches_sql_spec(
        clicks.read_cart_outcomes(warehouse), "stream_cart_to_purchase", data_dir
    )


@pytest.mark.parametrize("stop_at", [orders.CUSTOMER_VALUE, orders.COUNTED_ORDERS])
def test_order_spanning_batches_is_counted_once(spark, warehouse, tmp_path, stop_at):
    def run_job(items_df):
        orders.track_customer_value(items_df, warehouse)

    data_dir = write_tables(tmp_path / "raw")
    run_batches_with_restart(
        spark, data_dir, "raw_order_items", generate_shuffled_items(), run_job, stop_at
    )
    result_df = warehouse.read(orders.CUSTOMER_VALUE).drop("cents")
    assert_matches_sql_spec(result_df, "stream_customer_value", data_dir)


def test_margin_alert_is_emitted_exactly_once_per_loss(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        raw_users=[
            {"id": n, "latitude": 40.0 + n, "longitude": 10.0} for n in (1, 1, 2, 9)
        ],
        raw_inventory_items=[
            {"id": 1, "cost": 20.0, "product_distribution_center_id": 1}
        ],
        raw_distribution_centers=[
            {"id": 1, "name": "South", "latitude": 40.0, "longitude": 10.0}
        ],
    )
    _, *lookup_dfs = Models.from_folder(spark, data_dir).inputs_of("shipments")

    def run_job(items_df):
        orders.emit_margin_alerts(items_df, *lookup_dfs, warehouse)

    run_batches_with_restart(
        spark,
        data_dir,
        "raw_order_items",
        generate_shuffled_items(),
        run_job,
        orders.MARGIN_ALERTS,
    )
    assert_matches_sql_spec(
        warehouse.read(orders.MARGIN_ALERTS), "stream_margin_alerts", data_dir
    )


def test_update_journey_handles_late_and_duplicate_files(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw", raw_users=[{"id": 1, "email": "one@shop.example"}]
    )
    users_df = Models.from_folder(spark, data_dir)["stg_users"]
    payloads = {
        row["metadata_filename"]: row["event_data"]
        for row in generate_shuffled_clicks()
    }
    files = make_click_file_rows(payloads)

    def run_job(notifications_df):
        ingest.update_journey(notifications_df, users_df, warehouse)

    run_batches_with_restart(
        spark,
        data_dir,
        "click_files",
        files + files[:40],
        run_job,
        "fct_clickstream_sessions",
    )
    assert_matches_sql_spec(
        warehouse.read("fct_clickstream_sessions"), "journey_from_stream", data_dir
    )


def test_streaming_ingest_and_backfill_load_each_file_once(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"day 1/a.json": make_click_json(1, "a", 0, unknown_key=[1])}
    )
    click_load.backfill_folder(input_dir, warehouse)
    query = ingest.ingest_click_folder(input_dir, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_files(input_dir, {"b.part": make_click_json(2, "a", 5)})
        (tmp_path / "in/b.part").rename(tmp_path / "in/b.json")
        query.processAllAvailable()
    finally:
        query.stop()
    loaded = collect_rows(
        warehouse.read("raw_clickstream"), "metadata_filename", "event_data"
    )
    assert sorted(loaded) == [
        ("b.json", make_click_json(2, "a", 5)),
        ("day 1/a.json", make_click_json(1, "a", 0, unknown_key=[1])),
    ]


def test_empty_and_very_late_files_are_ingested_once(warehouse, tmp_path):
    input_dir = write_files(tmp_path / "in", {"new.json": make_click_json(1, "a", 0)})
    ingest.ingest_click_folder(input_dir, warehouse)
    write_files(input_dir, {"empty.json": "", "old.json": make_click_json(2, "a", 5)})
    os.utime(tmp_path / "in/old.json", (10**9, 10**9))
    for _ in range(2):
        ingest.ingest_click_folder(input_dir, warehouse)
    history = collect_rows(
        warehouse.read(click_load.CLICK_HISTORY), "file_name", "rows_loaded"
    )
    assert sorted(history) == [("empty.json", 0), ("new.json", 1), ("old.json", 1)]
    assert warehouse.read("raw_clickstream").count() == 2
