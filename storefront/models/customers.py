"""The customer dimension, lifetime value and value segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    try_divide,
    when,
    zeroifnull,
)

from storefront.functions.money import from_cents
from storefront.functions.text import full_name
from storefront.models.sales import get_revenue_items
from storefront.operators.skew import skew_aware_join

# Inclusive lifetime revenue bounds for the medium-value segment.
MEDIUM_VALUE_RANGE = (100, 500)


def value_segment(
    cents: Column, medium_range: tuple[int, int] = MEDIUM_VALUE_RANGE
) -> Column:
    """Map revenue in cents to ``customer_segment``; null, zero or negative revenue is "Lead"."""
    low, high = medium_range
    return (
        when(cents > high * 100, "High Value")
        .when(cents >= low * 100, "Medium Value")
        .when(cents > 0, "Low Value")
        .otherwise("Lead")
        .alias("customer_segment")
    )


def dim_customers(users: DataFrame) -> DataFrame:
    """Build the customer dimension with full name, location and registration timestamp."""
    return users.select(
        "user_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "age",
        "gender",
        "state",
        "city",
        "country",
        "user_lat",
        "user_lng",
        "traffic_source",
        col("created_at").alias("registration_date"),
    )


def int_customer_orders(
    users: DataFrame,
    order_items: DataFrame,
    medium_range: tuple[int, int] = MEDIUM_VALUE_RANGE,
) -> DataFrame:
    """Compute each customer's order dates, order count, lifetime revenue and value segment.

    ``average_order_value`` is the mean item price, not the mean order total.
    """
    order_stats = (
        get_revenue_items(order_items)
        .groupBy("user_id")
        .agg(
            F.min("created_at_ts").alias("first_order_ts"),
            F.max("created_at_ts").alias("last_order_ts"),
            count_distinct("order_id").alias("orders"),
            F.sum("cents").alias("cents"),
            count("cents").alias("priced_items"),
        )
    )
    customers = users.select(
        "user_id", "first_name", "last_name", "email", "age", "country"
    )
    revenue = from_cents("cents")
    return skew_aware_join(customers, order_stats, ["user_id"], "left").select(
        *customers.columns,
        "first_order_ts",
        "last_order_ts",
        zeroifnull("orders").alias("total_orders"),
        zeroifnull(revenue).alias("lifetime_revenue"),
        zeroifnull(try_divide(revenue, "priced_items")).alias("average_order_value"),
        value_segment(col("cents"), medium_range),
    )
