"""Revenue filters for order items, and the daily sales and revenue fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    lag,
    when,
)

from storefront.functions.money import from_cents, to_cents
from storefront.functions.times import day_of

# Valid order item statuses.
ITEM_STATUSES = ("Shipped", "Complete", "Returned", "Cancelled", "Processing")
SHIPPED, COMPLETE, RETURNED, CANCELLED, PROCESSING = ITEM_STATUSES


def is_revenue_item() -> Column:
    """Return whether an item counts as revenue: its status is not null, cancelled or returned."""
    return ~col("item_status").isin(CANCELLED, RETURNED)


def is_returned() -> Column:
    """Return whether an item's status is ``Returned``."""
    return col("item_status") == RETURNED


def get_revenue_items(order_items: DataFrame) -> DataFrame:
    """Filter to revenue items and add ``cents`` (the sale price) and ``order_date``."""
    return order_items.filter(is_revenue_item()).withColumns(
        {"cents": to_cents("sale_price"), "order_date": day_of("created_at_ts")}
    )


def get_purchases(order_items: DataFrame) -> DataFrame:
    """Return revenue items with a non-null user id and order date, for use in purchase history."""
    return get_revenue_items(order_items).filter(
        "user_id IS NOT NULL AND order_date IS NOT NULL"
    )


def return_rate_pct(returned_cents: Column, gross_cents: Column) -> Column:
    """Compute returns as a percentage of gross revenue, or 0 if gross revenue is not positive."""
    return when(gross_cents > 0, returned_cents * 100.0 / gross_cents).otherwise(0.0)


def fct_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, items and returns by day, with the previous day's order count.

    The previous day is the most recent earlier date with orders. Orders with a null timestamp are
    grouped under a null date, which sorts last.
    """
    daily = orders.groupBy(
        day_of("created_at_ts").cast("timestamp_ntz").alias("sales_date")
    ).agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("user_id").alias("unique_customers"),
        F.sum("item_count").alias("total_items_sold"),
        count_if(col("order_status") == RETURNED).alias("total_returns"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy(asc_nulls_last("sales_date"))
    return daily.withColumn(
        "previous_day_orders", lag("total_orders").over(date_window)
    )


def report_date() -> Column:
    """Return an order item's reporting date: its creation timestamp truncated to the day."""
    return day_of("created_at_ts").cast("timestamp_ntz").alias("report_date")


def fct_revenue_performance(order_items: DataFrame) -> DataFrame:
    """Compute daily gross revenue, returned value, net revenue and return rate.

    Gross revenue already excludes returns, so the return rate can exceed 100%. Net revenue
    subtracts returns a second time.
    """
    cents = col("cents")
    gross = col("gross_cents")
    returned = col("returned_cents")
    daily = (
        order_items.withColumn("cents", to_cents("sale_price"))
        .groupBy(report_date())
        .agg(
            F.sum(when(is_revenue_item(), cents).otherwise(0)).alias("gross_cents"),
            F.sum(when(is_returned(), cents).otherwise(0)).alias("returned_cents"),
            count_distinct("order_id").alias("total_orders"),
        )
    )
    return daily.select(
        "report_date",
        from_cents(gross).alias("gross_revenue"),
        from_cents(returned).alias("returned_value"),
        "total_orders",
        from_cents(gross - returned).alias("net_revenue"),
        return_rate_pct(returned, gross).alias("return_rate_pct"),
    )
