"""Entry points that run each batch job on a folder of raw tables in a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storefront.models.catalog import Models
from storefront.plans import (
    click_load,
    customer_history,
    erasure,
    event_feeds,
    incremental,
    landing,
    marts,
    refresh,
    session_repair,
)
from storefront.quality.ingestion import summarize_daily_loads
from storefront.sources.csv_files import parse_csv_records
from storefront.sources.publication import Publication
from storefront.sources.raw import read_raw, create_seeded_warehouse
from storefront.sources.scratch import new_scratch_path
from storefront.sources.warehouse import Warehouse

# Snapshot dates of the users landing table and the pending export.
USERS_AS_OF = date(2025, 1, 1)
EXPORT_AS_OF = date(2025, 3, 1)

ERASURE_CUT_OFF = date(2024, 7, 1)


def csv_folder_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split CSV file contents into numbered records and flag malformed quoting."""
    return parse_csv_records(read_raw(spark, data_dir, "csv_files"))


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending CSV files into the landing tables and return a per-file report."""
    return landing.load_records(
        read_raw(spark, data_dir, "csv_records"), Warehouse.scratch(spark)
    )


def csv_typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user export's accepted records, cast to the users schema."""
    validated = landing.validate_records(
        read_raw(spark, data_dir, "csv_records"), ["users"]
    )
    return landing.cast_accepted_records(validated, "users")


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV records and return them with their rejection reasons."""
    validated = landing.validate_records(read_raw(spark, data_dir, "csv_records"))
    return landing.quarantine(validated, Warehouse.scratch(spark))


def customer_value_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer and sales tables from the CSV files and return each customer's value."""
    records = read_raw(spark, data_dir, "csv_records")
    return refresh.CUSTOMER_MART.refresh(records, Warehouse.scratch(spark))[
        "int_customer_orders"
    ]


def logistics_margin_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistics tables from the CSV files and return the margin per order item."""
    records = read_raw(spark, data_dir, "csv_records")
    models = refresh.LOGISTICS_MART.refresh(records, Warehouse.scratch(spark))
    return models["fct_logistics_optimization"]


def models_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models from the raw tables and return a summary of each."""
    models = Models.from_folder(spark, data_dir)
    refresh.full_refresh(models, Warehouse.scratch(spark))
    return refresh.describe_models(models)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending CSV and JSON files, build and test the models, and return a per-model report."""
    records = read_raw(spark, data_dir, "csv_records")
    files = read_raw(spark, data_dir, "click_files")
    return refresh.run_platform(records, files, Warehouse.scratch(spark)).report()


def clickstream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill files missing from the raw click table and return a per-file report."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_clickstream")
    return click_load.backfill(read_raw(spark, data_dir, "click_files"), warehouse)


def clickstream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw click table by ingestion date and return a daily load summary."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_clickstream")
    click_load.compact_clicks(warehouse)
    return summarize_daily_loads(warehouse.read("raw_clickstream"))


def order_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV export into the order items and return every item with its merge action."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_order_items")
    actions = incremental.upsert_order_items(
        read_raw(spark, data_dir, "csv_records"), warehouse
    )
    return incremental.with_merge_actions(warehouse.read("raw_order_items"), actions)


def revenue_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue table, merge the CSV export, and recompute only affected dates."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_order_items")
    incremental.refresh_revenue(warehouse)
    return incremental.merge_export(read_raw(spark, data_dir, "csv_records"), warehouse)


def journey_late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table, load pending click files, and return the session changes."""
    warehouse = create_seeded_warehouse(spark, data_dir, "raw_clickstream")
    session_repair.refresh_sessions(warehouse)
    click_load.load_click_files(read_raw(spark, data_dir, "click_files"), warehouse)
    return session_repair.refresh_sessions(warehouse)


def event_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the batch events as JSON files, and read them back."""
    publication = Publication(spark, new_scratch_path(spark))
    return event_feeds.export_events(
        read_raw(spark, data_dir, "raw_events"), publication
    )


def unified_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch export and the clickstream into a deduplicated event history table."""
    models = Models.from_folder(spark, data_dir)
    history = event_feeds.merge_event_feeds(
        models["batch_events"], models["click_events"]
    )
    return Warehouse.scratch(spark).store("unified_event_history", history)


def marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model tables, then read them back and profile each column."""
    publication = Publication(spark, new_scratch_path(spark))
    marts.publish_marts(Models.from_folder(spark, data_dir), publication)
    return marts.describe_marts(publication)


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the users snapshot and then the CSV export; return each customer's version history."""
    warehouse = Warehouse.scratch(spark)
    records = read_raw(spark, data_dir, "csv_records")
    customer_history.apply_user_snapshot(
        read_raw(spark, data_dir, "raw_users"), USERS_AS_OF, warehouse
    )
    customer_history.apply_user_export(records, EXPORT_AS_OF, warehouse)
    return warehouse.read(customer_history.CUSTOMER_HISTORY)


def inactive_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase long-inactive customers' PII from copies of the tables and return the stored users."""
    warehouse = create_seeded_warehouse(spark, data_dir, *erasure.ACTIVITY_TABLES)
    return erasure.erase_inactive_customers(warehouse, ERASURE_CUT_OFF)
