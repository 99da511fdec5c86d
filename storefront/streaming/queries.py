"""Queries that run a streaming job over all raw data in a folder and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from storefront.models.catalog import Models
from storefront.models.staging import click_events
from storefront.plans.click_load import CLICK_HISTORY
from storefront.sources.raw import stream_raw, create_seeded_warehouse
from storefront.sources.schemas import LINE_KEY
from storefront.sources.warehouse import Warehouse
from storefront.streaming import clicks, ingest, orders, sessions


def clickstream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the click files into an empty raw click table and return its events."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_clicks(stream_raw(spark, data_dir, "click_files"), warehouse)
    events = click_events(warehouse.read("raw_clickstream"))
    return events.select(*LINE_KEY, "event_id", "user_id", "raw_session_id", "event_ts")


def click_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, line counts and load status of each ingested click file."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_clicks(stream_raw(spark, data_dir, "click_files"), warehouse)
    return warehouse.read(CLICK_HISTORY).drop("loaded_at")


def journey_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the click files to the raw click table and return the refreshed journey table."""
    users = Models.from_folder(spark, data_dir)["stg_users"]
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_clickstream")
    return ingest.update_journey(
        stream_raw(spark, data_dir, "click_files"), users, warehouse
    )


def stream_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its final session id, after corrections for late events."""
    warehouse = Warehouse.scratch(spark)
    sessions.track_live_sessions(
        stream_raw(spark, data_dir, "raw_clickstream"), warehouse
    )
    return warehouse.read(sessions.LIVE_EVENTS).drop("out_of_order", "session_no")


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start, end, event count and purchase count."""
    warehouse = Warehouse.scratch(spark)
    sessions.track_session_windows(
        stream_raw(spark, data_dir, "raw_clickstream"), warehouse
    )
    return warehouse.read(sessions.SESSION_WINDOWS).drop("session_no")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated click events."""
    warehouse = Warehouse.scratch(spark)
    clicks.deduplicate_events(stream_raw(spark, data_dir, "raw_clickstream"), warehouse)
    return warehouse.read(clicks.DISTINCT_EVENTS).drop("identity")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click event counts per hour and action."""
    warehouse = Warehouse.scratch(spark)
    clicks.track_hourly_traffic(
        stream_raw(spark, data_dir, "raw_clickstream"), warehouse
    )
    return warehouse.read(clicks.HOURLY_TRAFFIC)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart event with the next purchase within 30 minutes, if any."""
    warehouse = Warehouse.scratch(spark)
    clicks.match_carts(stream_raw(spark, data_dir, "raw_clickstream"), warehouse)
    return clicks.read_cart_outcomes(warehouse)


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime revenue and segment."""
    warehouse = Warehouse.scratch(spark)
    orders.track_customer_value(
        stream_raw(spark, data_dir, "raw_order_items"), warehouse
    )
    return warehouse.read(orders.CUSTOMER_VALUE).drop("cents")


def stream_margin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items with a negative margin after shipping."""
    models = Models.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders.emit_margin_alerts(
        stream_raw(spark, data_dir, "raw_order_items"),
        models["stg_inventory_items"],
        models["stg_users"],
        models["stg_distribution_centers"],
        warehouse,
    )
    return warehouse.read(orders.MARGIN_ALERTS)
