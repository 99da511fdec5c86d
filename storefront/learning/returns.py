"""Predict whether an item will be returned, using features available at order time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from storefront.functions.money import to_cents
from storefront.functions.times import day_of
from storefront.learning.fitting import train_classifier, with_probability
from storefront.models.logistics import get_product_labels
from storefront.models.sales import COMPLETE, RETURNED, is_returned
from storefront.operators.skew import skew_aware_join

MODEL = "return_model"
FEATURES = ["department", "category", "log_price"]


def label_settled_items(order_items: DataFrame) -> DataFrame:
    """Filter to completed or returned items and add the ``returned`` label."""
    settled = order_items.filter(col("item_status").isin(COMPLETE, RETURNED))
    return settled.withColumn("returned", is_returned())


def _with_features(order_items: DataFrame, products: DataFrame) -> DataFrame:
    enriched = skew_aware_join(
        order_items, get_product_labels(products), ["product_id"], "left"
    )
    return enriched.withColumn("log_price", log1p(F.abs(to_cents("sale_price")) / 100))


def train(
    order_items: DataFrame, products: DataFrame, cut_off: date, model_path: str
) -> None:
    """Train on settled items ordered before the cut-off and save the model to a new path."""
    train_df = label_settled_items(order_items).filter(
        day_of("created_at_ts") < cut_off
    )
    train_classifier(
        _with_features(train_df, products), FEATURES, col("returned"), model_path
    )


def score(order_items: DataFrame, products: DataFrame, model_path: str) -> DataFrame:
    """Add ``return_probability`` from a saved model to items of any status."""
    features_df = _with_features(order_items, products)
    scored = with_probability(features_df, model_path, "return_probability")
    return scored.select(*order_items.columns, "return_probability")
