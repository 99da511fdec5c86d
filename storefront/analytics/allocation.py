"""Minimum-cost allocation of unsold inventory to pending order items.

Each product is an independent assignment problem: its pending items are the jobs, and the centers
that stock it are the sources. Items are matched against centers rather than individual units.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from storefront.functions.geo import great_circle_km
from storefront.functions.money import from_cents, sum_or_zero, to_cents
from storefront.models.logistics import (
    STANDARD_SHIPPING_RATE,
    ShippingRate,
    deduplicate_locations,
)
from storefront.models.sales import PROCESSING
from storefront.operators.assignment import assign_min_cost
from storefront.operators.ordered import add_row_numbers
from storefront.operators.skew import skew_aware_join, get_shuffle_partitions
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse

ALLOCATION_PLAN = "stock_allocation_plan"


@dataclass(frozen=True)
class AllocationResult:
    """``plan`` has one row per allocated item; ``summary`` one per product with pending items."""

    plan: DataFrame
    summary: DataFrame


def allocate_stock(
    order_items: DataFrame,
    inventory: DataFrame,
    users: DataFrame,
    centers: DataFrame,
    warehouse: Warehouse,
    rate: ShippingRate = STANDARD_SHIPPING_RATE,
) -> AllocationResult:
    """Allocate unsold stock to as many pending items as possible at minimum total shipping cost.

    Customers and centers without a location are excluded. Each center allocates its oldest units
    first (FIFO). The plan is written to the warehouse.
    """
    pending = _get_pending_items(order_items, users)
    available = _get_available_units(inventory, centers)
    assignments = _assign_centers(pending, available, rate)
    units = add_row_numbers(
        available, ["product_id", "dc_id"], ["created_at", "row_id"], "slot"
    )
    plan = assignments.join(units, ["product_id", "dc_id", "slot"]).select(
        "product_id", "order_item_id", "inventory_item_id", "dc_id", "shipping_cost"
    )
    plan = warehouse.store(ALLOCATION_PLAN, plan)
    return AllocationResult(plan, _summarize_allocation(pending, available, plan))


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` to distinguish duplicate rows, and materialize to keep the ids stable."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


def _get_pending_items(order_items: DataFrame, users: DataFrame) -> DataFrame:
    """Return items in processing status that have a product id and a customer location."""
    is_pending = (col("item_status") == PROCESSING) & col("product_id").isNotNull()
    items = order_items.filter(is_pending).select(
        "product_id", "order_item_id", "user_id"
    )
    user_locations = deduplicate_locations(users, "user_id", "user_lat", "user_lng")
    return _with_row_ids(
        skew_aware_join(items, user_locations, ["user_id"]).drop("user_id")
    )


def _get_available_units(inventory: DataFrame, centers: DataFrame) -> DataFrame:
    """Return unsold units that have a product id and a center location."""
    units = inventory.filter("sold_at IS NULL AND product_id IS NOT NULL").select(
        "product_id", "dc_id", "inventory_item_id", "created_at"
    )
    center_locations = deduplicate_locations(centers, "dc_id", "dc_lat", "dc_lng")
    return _with_row_ids(skew_aware_join(units, center_locations, ["dc_id"]))


def _assign_centers(
    pending: DataFrame, available: DataFrame, rate: ShippingRate
) -> DataFrame:
    """Return allocated items with their center, ``slot`` within that center and shipping cost."""

    def shipping_cost_cents(center: Column) -> Column:
        distance_km = great_circle_km(
            "user_lat", "user_lng", center["dc_lat"], center["dc_lng"]
        )
        return to_cents(rate.cost(distance_km))

    # Pre-aggregate units so each product's array has at most one entry per center.
    center_cols = ("dc_id", "dc_lat", "dc_lng")
    supply = materialize(
        available.groupBy(col("product_id").alias("problem"), *center_cols)
        .agg(count("*").alias("units"))
        .groupBy("problem")
        .agg(sort_array(collect_list(struct(*center_cols, "units"))).alias("centers"))
    )
    # Repartition because rows are small but CPU-heavy: each needs the distance to every center.
    repartitioned = pending.repartition(get_shuffle_partitions(pending), "row_id")
    items = skew_aware_join(
        repartitioned.withColumnRenamed("product_id", "problem"), supply, ["problem"]
    )
    jobs = items.select(
        "problem",
        "order_item_id",
        "row_id",
        col("centers.dc_id").alias("dc_ids"),
        transform("centers", shipping_cost_cents).alias("costs"),
    )
    capacities = supply.select("problem", col("centers.units").alias("capacities"))
    source_index = col("source").cast("int")
    return assign_min_cost(jobs, capacities, ["order_item_id", "row_id"]).select(
        col("problem").alias("product_id"),
        "order_item_id",
        get("dc_ids", source_index).alias("dc_id"),
        "slot",
        from_cents(get("costs", source_index)).alias("shipping_cost"),
    )


def _summarize_allocation(
    pending: DataFrame, available: DataFrame, plan: DataFrame
) -> DataFrame:
    """Aggregate demand, supply, allocations and shipping cost per product with pending items."""
    combined = (
        pending.select("product_id", lit(True).alias("is_item"))
        .union(available.select("product_id", lit(False)))
        .unionByName(
            plan.select("product_id", "shipping_cost"), allowMissingColumns=True
        )
    )
    product_totals = combined.groupBy("product_id").agg(
        count_if("is_item").alias("waiting_items"),
        count_if(~col("is_item")).alias("free_units"),
        count("shipping_cost").alias("allocated"),
        from_cents(sum_or_zero(to_cents("shipping_cost"))).alias("shipping_cost"),
    )
    return product_totals.filter("waiting_items > 0")
