"""Reconciliation checks between tables that should be consistent.

Each side is aggregated to one row per key before joining, so duplicate and hot keys are counted
without causing join fan-out.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from storefront.functions.money import sum_or_zero
from storefront.functions.times import day_of
from storefront.models.catalog import Models
from storefront.models.sales import is_revenue_item
from storefront.operators.skew import skew_aware_join


def count_rows(dfs: Mapping[str, DataFrame], group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row count column per named DataFrame, optionally grouped by ``group_by``."""
    tagged = (
        df.select(*group_by, lit(i).alias("frame")) for i, df in enumerate(dfs.values())
    )
    counts = (count_if(col("frame") == i).alias(name) for i, name in enumerate(dfs))
    return reduce(DataFrame.union, tagged).groupBy(*group_by).agg(*counts)


def check_row_count_parity(models: Models) -> DataFrame:
    """Compare row counts across the clickstream and customer models, which should preserve them."""
    counts = count_rows(
        {
            "raw_rows": models["raw_clickstream"],
            "staged_rows": models["stg_clickstream"],
            "sessionized_rows": models["int_sessionized_events"],
            "journey_rows": models["fct_clickstream_sessions"],
            "user_rows": models["raw_users"],
            "customer_rows": models["int_customer_orders"],
        }
    )
    return counts.withColumn(
        "journey_matches", col("journey_rows") == col("sessionized_rows")
    )


def reconcile_orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count total orders, rows produced by an inner join to users, and unmatched orders."""
    order_counts = orders.groupBy("user_id").agg(count("*").alias("orders"))
    account_counts = users.groupBy("user_id").agg(count("*").alias("accounts"))
    return order_counts.join(account_counts, "user_id", "left").select(
        sum_or_zero("orders").alias("order_rows"),
        sum_or_zero(col("orders") * col("accounts")).alias("joined_rows"),
        sum_or_zero(when(col("accounts").isNull(), col("orders"))).alias(
            "unmatched_rows"
        ),
    )


def find_shared_user_ids(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return user IDs present in both tables, using null-safe equality."""
    return (
        orders.select("user_id")
        .distinct()
        .intersect(users.select("user_id").distinct())
    )


def reconcile_orders_with_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders whose header and line items do not match, each with its first failed check."""
    has_id = col("order_id").isNotNull()
    headers = (
        orders.filter(has_id)
        .groupBy("order_id")
        .agg(
            count("*").alias("header_rows"),
            F.max("item_count").alias("declared_items"),
            F.max("user_id").alias("buyer"),
        )
    )
    items = (
        order_items.filter(has_id)
        .groupBy("order_id")
        .agg(
            count("*").alias("item_rows"),
            count("user_id").alias("rows_with_user"),
            F.min("user_id").alias("lowest_user"),
            F.max("user_id").alias("highest_user"),
        )
    )
    buyer = col("buyer")
    item_rows = col("item_rows")
    user_matches = (
        buyer.eqNullSafe(col("lowest_user"))
        & buyer.eqNullSafe(col("highest_user"))
        & (buyer.isNull() | (col("rows_with_user") == item_rows))
    )
    problem = (
        when(col("header_rows").isNull(), "no_header")
        .when(item_rows.isNull(), "no_items")
        .when(col("header_rows") > 1, "repeated_header")
        .when(~item_rows.eqNullSafe(col("declared_items")), "count_differs")
        .when(~user_matches, "user_differs")
    )
    return (
        headers.join(items, "order_id", "full")
        .select(
            "order_id",
            zeroifnull("header_rows").alias("header_rows"),
            zeroifnull("item_rows").alias("item_rows"),
            "declared_items",
            problem.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def reconcile_sales_with_stock(
    order_items: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return inventory units that are inconsistent with the revenue items referencing them.

    ``problem`` is the first failed check: 'unknown_unit', 'sold_twice' (in different orders),
    'other_product' or 'still_in_stock'. Each distorts margins or stock levels.
    """
    sales = (
        order_items.filter(is_revenue_item() & col("inventory_item_id").isNotNull())
        .groupBy("inventory_item_id")
        .agg(
            count("*").alias("item_rows"),
            (F.min("order_id") < F.max("order_id")).alias("several_orders"),
            F.min("product_id").alias("lowest_sold"),
            F.max("product_id").alias("highest_sold"),
        )
    )
    units = inventory.groupBy("inventory_item_id").agg(
        count("*").alias("unit_rows"),
        F.max("sold_at").alias("sold_at"),
        F.min("product_id").alias("lowest_stocked"),
        F.max("product_id").alias("highest_stocked"),
    )
    min_product_id = least("lowest_sold", "lowest_stocked")
    max_product_id = greatest("highest_sold", "highest_stocked")
    problem = (
        when(col("unit_rows").isNull(), "unknown_unit")
        .when(col("several_orders"), "sold_twice")
        .when(min_product_id < max_product_id, "other_product")
        .when(col("sold_at").isNull(), "still_in_stock")
    )
    return (
        sales.join(units, "inventory_item_id", "left")
        .select(
            "inventory_item_id",
            "item_rows",
            zeroifnull("unit_rows").alias("unit_rows"),
            problem.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def find_items_without_shipment(
    order_items: DataFrame, inventory: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return order items dropped by the logistics models, with the first unmatched reference.

    ``missing_link`` is 'unit', 'center' or 'user'. Margin reports silently omit these sales.
    """

    def with_match_flag(
        df: DataFrame, parents: DataFrame, join_key: str, flag_column: str
    ) -> DataFrame:
        parent_keys = (
            parents.select(join_key).distinct().withColumn(flag_column, lit(True))
        )
        return skew_aware_join(df, parent_keys, [join_key], "left")

    units = (
        with_match_flag(inventory, centers, "dc_id", "has_center")
        .groupBy("inventory_item_id")
        .agg(count("has_center").alias("known_centers"))
    )
    items = with_match_flag(order_items, users, "user_id", "has_user")
    missing_link = (
        when(col("known_centers").isNull(), "unit")
        .when(col("known_centers") == 0, "center")
        .when(col("has_user").isNull(), "user")
    )
    return (
        skew_aware_join(
            items, units, ["inventory_item_id"], "left", keys_from=order_items
        )
        .select(
            "order_item_id",
            "order_id",
            "sale_price",
            missing_link.alias("missing_link"),
        )
        .filter(col("missing_link").isNotNull())
    )


def reconcile_batch_with_stream(
    batch_events: DataFrame, click_events: DataFrame
) -> DataFrame:
    """Count event IDs present in both feeds or in only one, grouped by earliest event date."""
    all_events = batch_events.select(
        "event_id", "event_ts", lit(False).alias("streamed")
    ).union(click_events.select("event_id", "event_ts", lit(True)))
    event_stats = (
        all_events.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min(day_of("event_ts")).alias("event_date"),
            bool_or(~col("streamed")).alias("in_batch"),
            count_if("streamed").alias("stream_events"),
        )
    )
    in_batch = col("in_batch")
    stream_count = col("stream_events")
    return event_stats.groupBy("event_date").agg(
        count_if(in_batch & (stream_count > 0)).alias("in_both"),
        count_if(stream_count == 0).alias("batch_only"),
        count_if(~in_batch).alias("stream_only"),
        count_if(stream_count > 1).alias("resent"),
    )
