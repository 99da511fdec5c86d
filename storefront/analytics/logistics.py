"""Margins and delivery times per distribution center.

``margins`` is ``fct_logistics_optimization``. There are few centers, so each is a hot key, and
every report here aggregates or ranks within partitions before shuffling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    covar_pop,
    floor,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from storefront.functions.money import sum_money
from storefront.functions.times import hours_between, month_of
from storefront.operators.projection import select_with_pushdown_barrier
from storefront.operators.ranking import exact_percentiles, top_n_per_key
from storefront.operators.skew import skew_aware_join

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def compute_margin_by_distance(margins: DataFrame, band_km: int = 500) -> DataFrame:
    """Aggregate revenue, shipping cost and margin by center and shipping distance band."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    return margins.groupBy("dc_name", band.alias("band_km")).agg(
        F.count("*").alias("item_count"),
        count_if(col("net_profit_margin") < 0).alias("loss_items"),
        sum_money("sale_price").alias("revenue"),
        sum_money("estimated_shipping_cost").alias("shipping_cost"),
        sum_money("net_profit_margin").alias("net_margin"),
        avg("distance_km").alias("mean_distance_km"),
    )


def _filter_non_null_margins(margins: DataFrame) -> DataFrame:
    """Drop rows with a null margin, filtering on its input columns to allow predicate pushdown."""
    input_cols = (
        "sale_price",
        "product_cost",
        "user_lat",
        "user_lng",
        "dc_lat",
        "dc_lng",
    )
    return margins.filter(" AND ".join(f"{name} IS NOT NULL" for name in input_cols))


def find_loss_making_products(margins: DataFrame, count: int = 10) -> DataFrame:
    """Return each center's top ``count`` products by net loss after shipping."""
    losses = (
        _filter_non_null_margins(margins)
        .filter(col("product_id").isNotNull())
        .groupBy("dc_name", "product_id")
        .agg(
            F.count("*").alias("item_count"),
            sum_money("net_profit_margin").alias("net_margin"),
            sum_money("estimated_shipping_cost").alias("shipping_cost"),
        )
        .filter("net_margin < 0")
    )
    sort_order = [asc("net_margin"), asc("product_id")]
    return top_n_per_key(losses, ["dc_name"], sort_order, count, "loss_rank").select(
        "dc_name",
        "loss_rank",
        "product_id",
        "item_count",
        "net_margin",
        "shipping_cost",
    )


def estimate_margin_quantiles(margins: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 margin and the p95 shipping distance per center."""
    quantiles = percentile_approx(
        "net_profit_margin", [0.05, 0.5, 0.95], QUANTILE_ACCURACY
    )
    return (
        _filter_non_null_margins(margins)
        .groupBy("dc_name")
        .agg(
            F.count("*").alias("item_count"),
            quantiles[0].alias("margin_p05"),
            quantiles[1].alias("margin_p50"),
            quantiles[2].alias("margin_p95"),
            percentile_approx("distance_km", 0.95, QUANTILE_ACCURACY).alias(
                "distance_p95"
            ),
        )
    )


def compute_lead_times(order_items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the exact p50 and p90 of dispatch and transit hours per center and month."""
    leg_durations = {
        "dispatch": hours_between("created_at_ts", "shipped_at"),
        "transit": hours_between("shipped_at", "delivered_at"),
    }
    lead_times = select_with_pushdown_barrier(
        order_items,
        "inventory_item_id",
        month_of("created_at_ts").alias("order_month"),
        *(hours.alias(leg) for leg, hours in leg_durations.items()),
    ).filter("dispatch >= 0 AND transit >= 0")
    units = inventory.select("inventory_item_id", "dc_id")
    group_cols = ["dc_id", "order_month"]
    unpivoted = skew_aware_join(
        lead_times, units, ["inventory_item_id"], keys_from=order_items
    ).unpivot(group_cols, list(leg_durations), "leg", "hours")
    percentiles = {"p50": 0.5, "p90": 0.9}
    return (
        exact_percentiles(unpivoted, [*group_cols, "leg"], "hours", percentiles)
        .groupBy(*group_cols)
        .agg(
            F.max("values").alias("item_count"),
            *(
                F.max(when(col("leg") == leg, col(name))).alias(f"{leg}_{name}")
                for leg in leg_durations
                for name in percentiles
            ),
        )
    )


def fit_delivery_time_regression(shipments: DataFrame) -> DataFrame:
    """Fit a least-squares regression of delivery hours on distance per center and report its RMSE.

    ``shipments`` contains each order item's timestamps and ``distance_km``.
    """
    hours = col("hours")
    distance = col("distance_km")
    delivery_hours = hours_between("created_at_ts", "delivered_at").alias("hours")
    deliveries = select_with_pushdown_barrier(
        shipments, "dc_name", distance, delivery_hours
    )
    center_stats = (
        deliveries.filter(distance.isNotNull() & (hours >= 0))
        .groupBy("dc_name")
        .agg(
            F.count("*").alias("item_count"),
            avg(hours).alias("mean_hours"),
            avg(distance).alias("mean_distance"),
            var_pop(hours).alias("hours_variance"),
            covar_pop(hours, distance).alias("covariance"),
            when(F.min(distance) < F.max(distance), var_pop(distance)).alias(
                "variance"
            ),
        )
    )
    slope = try_divide("covariance", "variance")
    residual_variance = F.abs(col("hours_variance") - slope * col("covariance"))
    return center_stats.select(
        "dc_name",
        "item_count",
        (col("mean_hours") - slope * col("mean_distance")).alias("base_hours"),
        slope.alias("hours_per_km"),
        F.round(sqrt(residual_variance), 3).alias("rmse_hours"),
    )
