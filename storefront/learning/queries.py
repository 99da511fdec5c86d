"""Backtest each ML model on a directory of raw tables, using a time-based train/test split.

Models that can score new data are saved in ``warehouse``, which defaults to scratch storage.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.times import day_of
from storefront.learning import customers, demand, propensity, recommendations, returns
from storefront.learning.saved import save_model
from storefront.models.catalog import Models
from storefront.sources.raw import read_raw
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse

# Each model is trained on data from before its cut-off. The horizon end date is exclusive.
ORDER_CUT_OFF = date(2024, 7, 1)
ORDER_HORIZON_END = date(2025, 1, 1)
SESSION_CUT_OFF = date(2024, 10, 1)
DEMAND_CUT_OFF = date(2024, 12, 4)


def _load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.from_folder(spark, data_dir)["stg_order_items"]


def clv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual revenue for the six months after the cut-off."""
    items = _load_order_items(spark, data_dir)
    return customers.predict_revenue(items, ORDER_CUT_OFF, ORDER_HORIZON_END)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and label for the six months after the cut-off."""
    items = _load_order_items(spark, data_dir)
    return customers.predict_churn(items, ORDER_CUT_OFF, ORDER_HORIZON_END)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    return customers.cluster_customers(_load_order_items(spark, data_dir))


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save a purchase model on sessions before the cut-off, then score later sessions."""
    raw_clickstream = read_raw(spark, data_dir, "raw_clickstream")
    session_features = materialize(propensity.build_session_features(raw_clickstream))
    train_fn = partial(propensity.train, session_features, SESSION_CUT_OFF)
    model_path = save_model(
        warehouse or Warehouse.scratch(spark), propensity.MODEL_NAME, train_fn
    )
    test_df = session_features.filter(day_of("session_start") >= SESSION_CUT_OFF)
    return propensity.score(test_df, model_path).drop(*propensity.FEATURES)


def return_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save a return model on settled items before the cut-off, then score later ones."""
    models = Models.from_folder(spark, data_dir)
    items = models["stg_order_items"]
    products = models["stg_products"]
    train_fn = partial(returns.train, items, products, ORDER_CUT_OFF)
    model_path = save_model(
        warehouse or Warehouse.scratch(spark), returns.MODEL, train_fn
    )
    test_df = returns.label_settled_items(items).filter(
        day_of("created_at_ts") >= ORDER_CUT_OFF
    )
    return returns.score(test_df, products, model_path).select(
        "order_item_id", "product_id", "sale_price", "returned", "return_probability"
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the top ten product recommendations for each customer."""
    top_products = recommendations.recommend(
        _load_order_items(spark, data_dir), ORDER_CUT_OFF
    )
    return Warehouse.scratch(spark).store("product_recommendations", top_products)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecast and actual units per category for the four weeks after the cut-off."""
    inventory = Models.from_folder(spark, data_dir)["stg_inventory_items"]
    return demand.forecast_demand(inventory, DEMAND_CUT_OFF)
