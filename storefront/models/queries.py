"""Entry points that build each model from a raw data directory, materializing table models."""

from pyspark.sql import DataFrame, SparkSession

from storefront.models.catalog import Models
from storefront.sources.warehouse import Warehouse


def _build_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Models.from_folder(spark, data_dir)[name]


def _materialize_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Models.from_folder(spark, data_dir).store(name, Warehouse.scratch(spark))


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user accounts with standardized column names and a parsed sign-up timestamp."""
    return _build_view(spark, data_dir, "stg_users")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with standardized column names and parsed lifecycle timestamps."""
    return _build_view(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with standardized column names and parsed lifecycle timestamps."""
    return _build_view(spark, data_dir, "stg_order_items")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog with standardized column names."""
    return _build_view(spark, data_dir, "stg_products")


def stg_inventory_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory items with standardized column names and parsed receipt/sale timestamps."""
    return _build_view(spark, data_dir, "stg_inventory_items")


def stg_distribution_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution centers with standardized column names."""
    return _build_view(spark, data_dir, "stg_distribution_centers")


def stg_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events parsed from the raw clickstream JSON lines."""
    return _build_view(spark, data_dir, "stg_clickstream")


def int_sessionized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click events with their assigned session ids."""
    return _build_view(spark, data_dir, "int_sessionized_events")


def int_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each customer's order history, lifetime revenue and value segment."""
    return _materialize_table(spark, data_dir, "int_customer_orders")


def int_order_logistics_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with their unit cost, shipping origin and destination."""
    return _build_view(spark, data_dir, "int_order_logistics_joined")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension."""
    return _materialize_table(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension."""
    return _materialize_table(spark, data_dir, "dim_products")


def fct_clickstream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer journey table: sessionized events with customer attributes."""
    return _materialize_table(spark, data_dir, "fct_clickstream_sessions")


def fct_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily order, customer, item and return counts, sorted newest first."""
    return _materialize_table(spark, data_dir, "fct_daily_sales")


def fct_revenue_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily revenue and returns, sorted newest first."""
    return _materialize_table(spark, data_dir, "fct_revenue_performance")


def fct_logistics_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the distance, shipping cost and net margin of each order item."""
    return _materialize_table(spark, data_dir, "fct_logistics_optimization")
