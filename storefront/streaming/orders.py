"""Streaming order item jobs: customer value and margin alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.money import from_cents, sum_or_zero
from storefront.models.customers import value_segment
from storefront.models.logistics import fct_logistics_optimization, shipments
from storefront.models.sales import get_revenue_items
from storefront.models.staging import stg_order_items
from storefront.operators.projection import select_with_pushdown_barrier
from storefront.operators.skew import skew_aware_join
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Table, Warehouse
from storefront.streaming.runner import run_stream

CUSTOMER_VALUE = "live_customer_value"
COUNTED_ORDERS = "live_customer_orders"
MARGIN_ALERTS = "margin_alerts"

_ORDER_KEY_COLUMNS = ["user_id", "order_id"]


def track_customer_value(
    raw_order_items: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's order dates, order count, lifetime revenue and segment.

    Each batch increments the totals of its customers. A second table tracks the orders already
    counted, so an order whose items span multiple batches is counted once.
    """

    def apply_batch(items: DataFrame, batch_id: int) -> None:
        totals = warehouse.table(CUSTOMER_VALUE)
        counted = warehouse.table(COUNTED_ORDERS)
        if counted.progress >= batch_id:
            return
        deltas = materialize(_compute_order_deltas(items, counted))
        # Commit the counted orders last so that a retried batch sees their original state.
        if totals.progress < batch_id:
            totals.upsert(
                _compute_customer_totals(deltas, totals), ["user_id"], progress=batch_id
            )
        counted.append(
            deltas.filter("total_orders = 1").select(_ORDER_KEY_COLUMNS),
            progress=batch_id,
        )

    items = get_revenue_items(stg_order_items(raw_order_items)).filter(
        col("user_id").isNotNull()
    )
    items = items.select(*_ORDER_KEY_COLUMNS, "created_at_ts", "cents")
    return run_stream(items, warehouse.table(CUSTOMER_VALUE), apply_batch, every)


def _compute_order_deltas(items: DataFrame, counted_orders: Table) -> DataFrame:
    """Aggregate a batch into per-order deltas; ``total_orders`` is 1 for a new order, else 0."""
    deltas = items.groupBy(_ORDER_KEY_COLUMNS).agg(
        F.min("created_at_ts").alias("first_order_ts"),
        F.max("created_at_ts").alias("last_order_ts"),
        sum_or_zero("cents").alias("cents"),
    )
    is_new = col("order_id").isNotNull()
    if counted_orders.exists:
        # Semi-join first so that a small batch does not shuffle all the counted orders.
        deltas = materialize(deltas)
        existing = counted_orders.read_near(deltas).join(
            deltas, _ORDER_KEY_COLUMNS, "left_semi"
        )
        deltas = deltas.join(
            existing.withColumn("known", lit(True)), _ORDER_KEY_COLUMNS, "left"
        )
        is_new &= col("known").isNull()
    return deltas.withColumn("total_orders", is_new.cast("bigint")).drop("known")


def _compute_customer_totals(deltas: DataFrame, totals_table: Table) -> DataFrame:
    """Add the order deltas to the stored totals for the customers in a batch."""
    combined = deltas
    if totals_table.exists:
        stored = skew_aware_join(
            totals_table.read_near(deltas), deltas, ["user_id"], "left_semi"
        )
        combined = deltas.unionByName(stored, allowMissingColumns=True)
    totals = combined.groupBy("user_id").agg(
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("cents").alias("cents"),
    )
    revenue = from_cents("cents").alias("lifetime_revenue")
    return totals.select("*", revenue, value_segment(col("cents")))


def emit_margin_alerts(
    raw_order_items: DataFrame,
    inventory: DataFrame,
    users: DataFrame,
    centers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each incoming order item with a negative margin after shipping.

    On a run's second batch, inventory and user locations are written once to lookup tables
    partitioned by id. From then on, each batch reads only the partitions its items reference.
    """
    lookups = Warehouse.scratch(warehouse.spark)
    first_id = warehouse.table(MARGIN_ALERTS).progress + 1
    sources = {
        "stock_lookup": inventory.select("inventory_item_id", "cost", "dc_id"),
        "home_lookup": users.select("user_id", "user_lat", "user_lng"),
    }

    def look_up(name: str, items: DataFrame) -> DataFrame:
        if not (table := lookups.table(name)).exists:
            table.overwrite(sources[name], partitioned=True)
        return table.read_near(items)

    def apply_batch(items: DataFrame, batch_id: int) -> None:
        alerts = warehouse.table(MARGIN_ALERTS)
        if alerts.progress >= batch_id:
            return
        stock, coords = (
            look_up(n, items) if batch_id > first_id else sources[n] for n in sources
        )
        margins = fct_logistics_optimization(shipments(items, stock, coords, centers))
        metrics = select_with_pushdown_barrier(
            margins,
            "order_item_id",
            "order_id",
            "product_id",
            "dc_name",
            "sale_price",
            "distance_km",
            "estimated_shipping_cost",
            "net_profit_margin",
        )
        alerts.append(metrics.filter("net_profit_margin < 0"), progress=batch_id)

    items = stg_order_items(raw_order_items).select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        "sale_price",
    )
    return run_stream(items, warehouse.table(MARGIN_ALERTS), apply_batch, every)
