"""Entry points that run each analytics report on a folder of raw tables.

Reports that persist intermediate tables write them to ``warehouse``, or to scratch by default.
"""

from pyspark.sql import DataFrame, SparkSession

from storefront.analytics import (
    allocation,
    audience,
    customers,
    journeys,
    logistics,
    marketing,
    navigation,
    network,
    sales,
    stock,
)
from storefront.models.catalog import Models
from storefront.models.logistics import fct_logistics_optimization
from storefront.sources.warehouse import Warehouse

REPORTING_YEAR = 2024


def _load_models(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    models = Models.from_folder(spark, data_dir)
    return [models[name] for name in names]


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's length, entry and exit pages, user and outcome."""
    return journeys.session_summary(*_load_models(spark, data_dir, "click_events"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily session funnel from product view to cart to purchase."""
    return journeys.build_session_funnel(*_load_models(spark, data_dir, "click_events"))


def journey_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive visitor actions."""
    return navigation.count_journey_transitions(
        *_load_models(spark, data_dir, "click_events")
    )


def top_journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common session paths."""
    return navigation.find_top_journey_paths(
        *_load_models(spark, data_dir, "click_events")
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with an abandoned cart and the users to send a reminder to."""
    return journeys.find_abandoned_carts(
        *_load_models(spark, data_dir, "click_events", "stg_users")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the navigation graph."""
    return navigation.compute_pagerank(*_load_models(spark, data_dir, "click_events"))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its buyer's traffic sources within a 7-day lookback window."""
    return marketing.attribute_orders(
        *_load_models(spark, data_dir, "stg_orders", "batch_events")
    )


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view-to-purchase conversion for each product."""
    events, items = _load_models(spark, data_dir, "batch_events", "stg_order_items")
    return marketing.compute_product_view_conversion(events, items)


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each session ID to a household of linked accounts."""
    return audience.resolve_households(*_load_models(spark, data_dir, "batch_events"))


def approx_active_visitors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily and rolling 30-day active visitors from persisted daily sketches."""
    sketches = audience.daily_sketches(*_load_models(spark, data_dir, "batch_events"))
    warehouse = warehouse or Warehouse.scratch(spark)
    return audience.estimate_active_visitors(
        warehouse.store("daily_sketches", sketches)
    )


def approx_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most viewed product pages per month."""
    return marketing.find_trending_products(
        *_load_models(spark, data_dir, "batch_events")
    )


def customer_360_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist customer profiles with order, value, return and browsing metrics."""
    inputs = ("stg_users", "stg_orders", "stg_order_items", "click_events")
    profiles = customers.build_customer_profiles(
        *_load_models(spark, data_dir, *inputs)
    )
    return Warehouse.scratch(spark).store("customer_360_profile", profiles)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer value segments by country."""
    return customers.summarize_segments(
        *_load_models(spark, data_dir, "int_customer_orders")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.compute_rfm_scores(
        *_load_models(spark, data_dir, "stg_order_items")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly first-purchase cohort."""
    return customers.compute_cohort_retention(
        *_load_models(spark, data_dir, "stg_order_items")
    )


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of when each customer entered and left each value segment."""
    return customers.build_segment_history(
        *_load_models(spark, data_dir, "stg_order_items")
    )


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 days from each of the daily sales and revenue fact tables."""
    daily_sales, revenue = _load_models(
        spark, data_dir, "fct_daily_sales", "fct_revenue_performance"
    )
    return sales.get_latest_days(daily_sales, revenue)


def revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, rolling 7- and 28-day revenue, and 28-day distinct buyers."""
    return sales.compute_rolling_revenue(
        *_load_models(spark, data_dir, "stg_order_items")
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and returns by department, category and brand, with subtotals."""
    return sales.build_category_rollup(
        *_load_models(spark, data_dir, "stg_order_items", "stg_products")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in orders, with confidence and lift."""
    return sales.find_products_bought_together(
        *_load_models(spark, data_dir, "stg_order_items")
    )


def center_margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize margin by distribution center and shipping distance."""
    return logistics.compute_margin_by_distance(
        *_load_models(spark, data_dir, "fct_logistics_optimization")
    )


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products with the largest losses per distribution center."""
    return logistics.find_loss_making_products(
        *_load_models(spark, data_dir, "fct_logistics_optimization")
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin and distance quantiles per distribution center."""
    return logistics.estimate_margin_quantiles(
        *_load_models(spark, data_dir, "fct_logistics_optimization")
    )


def fulfilment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail dispatch and transit times per distribution center and month."""
    return logistics.compute_lead_times(
        *_load_models(spark, data_dir, "stg_order_items", "stg_inventory_items")
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of delivery time on distance for each distribution center."""
    shipped_items = fct_logistics_optimization(
        *_load_models(spark, data_dir, "shipments")
    )
    return logistics.fit_delivery_time_regression(shipped_items)


def nearest_center_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potential savings from shipping each item from the center nearest its buyer."""
    inputs = ("fct_logistics_optimization", "stg_distribution_centers")
    return network.compute_nearest_center_savings(
        *_load_models(spark, data_dir, *inputs)
    )


def center_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distribution center locations that minimize the distance to demand."""
    inputs = ("stg_order_items", "stg_users", "stg_distribution_centers")
    return network.relocate_centers(*_load_models(spark, data_dir, *inputs))


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock turnover per distribution center and category for the reporting year."""
    return stock.compute_stock_turnover(
        *_load_models(spark, data_dir, "stg_inventory_items"), REPORTING_YEAR
    )


def stock_on_hand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stock on hand and stock value per distribution center."""
    return stock.compute_stock_on_hand(
        *_load_models(spark, data_dir, "stg_inventory_items")
    )


def stock_allocation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Allocate available stock to pending items at minimum cost and summarize by product."""
    inputs = (
        "stg_order_items",
        "stg_inventory_items",
        "stg_users",
        "stg_distribution_centers",
    )
    tables = _load_models(spark, data_dir, *inputs)
    return allocation.allocate_stock(
        *tables, warehouse or Warehouse.scratch(spark)
    ).summary
