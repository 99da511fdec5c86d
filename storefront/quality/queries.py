"""Queries that run data tests, reconciliations and audits on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storefront.models.catalog import Models
from storefront.quality import (
    csv_profile,
    data_tests,
    ingestion,
    reconciliation,
    time_texts,
)
from storefront.quality.stalls import detect_feed_stalls
from storefront.sources.raw import read_raw

STALLS_AS_OF = datetime(2025, 1, 2)


def quality_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared data tests and return the failure count for each."""
    return data_tests.run_tests(Models.from_folder(spark, data_dir)).results


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the staging models."""
    return data_tests.find_duplicate_keys(Models.from_folder(spark, data_dir))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staging rows with a null in a required column."""
    return data_tests.find_missing_values(Models.from_folder(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, products and inventory items that violate referential integrity."""
    return data_tests.find_orphaned_rows(Models.from_folder(spark, data_dir))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order item statuses that are not among the accepted values."""
    return data_tests.KNOWN_ITEM_STATUS.failures(Models.from_folder(spark, data_dir))


def dq_non_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with negative lifetime revenue."""
    failures = data_tests.NO_NEGATIVE_REVENUE.failures(
        Models.from_folder(spark, data_dir)
    )
    return failures.select("user_id", "lifetime_revenue")


def recon_orders_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the orders-to-users join for unmatched orders and fan-out from duplicate users."""
    models = Models.from_folder(spark, data_dir)
    return reconciliation.reconcile_orders_with_users(
        models["stg_orders"], models["stg_users"]
    )


def recon_user_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user IDs present in both the orders and users tables."""
    models = Models.from_folder(spark, data_dir)
    return reconciliation.find_shared_user_ids(
        models["stg_orders"], models["stg_users"]
    )


def row_count_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare input and output row counts of the clickstream and customer models."""
    return reconciliation.check_row_count_parity(Models.from_folder(spark, data_dir))


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header does not match their line items."""
    models = Models.from_folder(spark, data_dir)
    return reconciliation.reconcile_orders_with_items(
        models["stg_orders"], models["stg_order_items"]
    )


def stock_sale_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold units that are unknown, sold twice, mismatched on product, or still in stock."""
    models = Models.from_folder(spark, data_dir)
    items = models["stg_order_items"]
    inventory = models["stg_inventory_items"]
    return reconciliation.reconcile_sales_with_stock(items, inventory)


def logistics_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items dropped from the margin table due to a missing unit, center or user."""
    tables = Models.from_folder(spark, data_dir).inputs_of("shipments")
    return reconciliation.find_items_without_shipment(*tables)


def event_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of events found in the batch export, the clickstream, or both."""
    models = Models.from_folder(spark, data_dir)
    return reconciliation.reconcile_batch_with_stream(
        models["batch_events"], models["click_events"]
    )


def clickstream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the clickstream, including 'anonymous'."""
    return (
        Models.from_folder(spark, data_dir)["stg_clickstream"]
        .select("user_id")
        .distinct()
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, freshness and defect metrics for the raw clickstream table."""
    return ingestion.audit_click_table(read_raw(spark, data_dir, "raw_clickstream"))


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clickstream files loaded in the hour ending at the latest load."""
    return ingestion.get_recent_loads(read_raw(spark, data_dir, "raw_clickstream"))


def click_feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clickstream ingestion gaps longer than an hour, with the event count during each."""
    return detect_feed_stalls(
        read_raw(spark, data_dir, "raw_clickstream"), STALLS_AS_OF
    )


def click_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw clickstream lines that staging rejects because they are not JSON objects."""
    return Models.from_folder(spark, data_dir)["non_event_lines"]


def click_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in click payloads to detect schema drift."""
    return ingestion.profile_payloads(
        Models.from_folder(spark, data_dir)["click_payloads"]
    )


def unreadable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid raw timestamps, which become null in staging and fail a strict refresh."""
    return time_texts.find_invalid_timestamps(Models.from_folder(spark, data_dir))


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each pending CSV file from all of its records."""
    return csv_profile.profile_records(
        read_raw(spark, data_dir, "csv_records"), record_limit=0
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header fields of pending CSV files that differ from the declared schema."""
    return csv_profile.detect_header_drift(read_raw(spark, data_dir, "csv_records"))
