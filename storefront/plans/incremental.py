"""Incrementally merge a new export into the order items and daily revenue tables.

Each commit to the revenue table checkpoints the order items version it reflects, so the next run
can resume from the right point after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit

from storefront.models.sales import fct_revenue_performance, report_date
from storefront.models.staging import stg_order_items
from storefront.operators.ranking import first_per_key
from storefront.operators.skew import skew_aware_join
from storefront.plans import landing
from storefront.sources.schemas import landing_table
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse

ORDER_ITEMS = landing_table("order_items")
REVENUE = "fct_revenue_performance"


def merge_export(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run ``upsert_order_items`` followed by ``refresh_revenue``.

    An unpartitioned order items table is first partitioned by month, a one-time cost that benefits
    this and all later merges.
    """
    items = warehouse.table(ORDER_ITEMS)
    if items.exists and not items.manifest.partitions:
        items.compact()
    upsert_order_items(records, warehouse)
    return refresh_revenue(warehouse)


def upsert_order_items(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a CSV export into the order items landing table, keeping the latest record per id.

    Rejected records and those without an id are quarantined. Returns each changed ``id`` with its
    ``merge_action``, 'replaced' or 'inserted'.
    """
    validated = materialize(
        landing.validate_records(records, ["order_items"], require_id=True)
    )
    landing.quarantine_rejected_records(validated, warehouse)
    incoming = landing.cast_accepted_records(
        validated, "order_items", "file_path", "record_no"
    )
    latest = first_per_key(incoming, ["id"], [desc("file_path"), desc("record_no")])
    changes = materialize(latest.drop("file_path", "record_no"))

    table = warehouse.table(ORDER_ITEMS)
    existing_ids = table.read_or_empty(changes).select("id").distinct()
    table.upsert(changes, ["id"])

    changed_ids = changes.select("id")
    replaced = existing_ids.join(changed_ids, "id", "left_semi")
    actions = changed_ids.join(
        replaced.withColumn("merge_action", lit("replaced")), "id", "left"
    )
    return actions.fillna({"merge_action": "inserted"})


def with_merge_actions(order_items: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each item's ``merge_action`` from ``upsert_order_items``, defaulting to 'untouched'."""
    labelled = skew_aware_join(order_items, materialize(actions), ["id"], "left")
    return labelled.fillna({"merge_action": "untouched"})


def refresh_revenue(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the daily revenue table from the order items landing table.

    Only dates with added or removed items are recomputed, reading just their monthly partitions.
    Dates with no remaining items are deleted. Returns the table with ``refreshed`` set for the
    recomputed dates.
    """
    items = warehouse.table(ORDER_ITEMS)
    revenue = warehouse.table(REVENUE)
    if not items.has_changed_since(revenue.progress):
        return revenue.read().withColumn("refreshed", lit(False))
    changed_items = items.changed_since(revenue.progress)
    if changed_items is None:
        rebuilt = fct_revenue_performance(stg_order_items(items.read()))
        revenue.overwrite(rebuilt, progress=items.version)
        return revenue.read().withColumn("refreshed", lit(True))

    dates = materialize(stg_order_items(changed_items).select(report_date()).distinct())
    partition_lookup = dates.select(
        col("report_date").cast("string").alias("created_at")
    )
    staged = stg_order_items(items.read_near(partition_lookup))
    affected_dates = dates.select(
        col("report_date").alias("day"), lit(True).alias("refreshed")
    )
    # Broadcast the dates: their number is bounded, and a shuffle by date would be skewed by sales.
    affected_dates = broadcast(affected_dates)
    affected_items = staged.join(
        affected_dates, report_date().eqNullSafe(col("day")), "left_semi"
    )
    recomputed = fct_revenue_performance(affected_items)
    revenue.upsert(
        recomputed, ["report_date"], deleted_keys=dates, progress=items.version
    )
    flagged = revenue.read().join(
        affected_dates, col("report_date").eqNullSafe(col("day")), "left"
    )
    return flagged.drop("day").fillna({"refreshed": False})
