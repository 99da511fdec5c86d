"""The product dimension and shipping cost models for order items."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col

from storefront.functions.geo import great_circle_km
from storefront.operators.ranking import first_per_key


@dataclass(frozen=True)
class ShippingRate:
    """Per-item shipping rate: a base cost plus a cost per kilometer."""

    base_cost: float = 2.0
    cost_per_km: float = 0.05

    def cost(self, distance_km: Column) -> Column:
        """Return the shipping cost for a distance, rounded to the nearest cent."""
        return F.round(distance_km * self.cost_per_km + self.base_cost, 2)


STANDARD_SHIPPING_RATE = ShippingRate()


def deduplicate_locations(df: DataFrame, key: str, lat: str, lng: str) -> DataFrame:
    """Drop nulls and keep one location per key, by lowest latitude and then lowest longitude."""
    return first_per_key(df.select(key, lat, lng).dropna(), [key], [asc(lat), asc(lng)])


def get_product_labels(products: DataFrame) -> DataFrame:
    """Return each product's first (``department``, ``category``, ``brand``) in sort order."""
    label_columns = ["department", "category", "brand"]
    labels = products.select(
        "product_id", "department", "product_category", "product_brand"
    )
    order_by = [asc_nulls_last(column) for column in label_columns]
    return first_per_key(
        labels.toDF("product_id", *label_columns), ["product_id"], order_by
    )


def dim_products(products: DataFrame, centers: DataFrame) -> DataFrame:
    """Build the product dimension with each product's dispatch center name (null if unknown)."""
    product_attributes = products.select(
        "product_id",
        "product_name",
        "product_category",
        "product_brand",
        "retail_price",
        "department",
        "dc_id",
    )
    center_names = centers.select("dc_id", col("dc_name").alias("dispatch_center_name"))
    return product_attributes.join(center_names, "dc_id", "left").drop("dc_id")


def shipments(
    order_items: DataFrame, inventory: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Enrich order items with unit cost, customer location and origin distribution center.

    The inner joins drop unmatched items, and duplicate keys fan out rows. Each join uses a
    different key and has a plain scan on one side, so AQE can split skewed partitions.
    """
    unit_costs = inventory.select(
        "inventory_item_id", col("cost").alias("product_cost"), "dc_id"
    )
    user_locations = users.select("user_id", "user_lat", "user_lng")
    items_with_cost = order_items.join(unit_costs, "inventory_item_id")
    return items_with_cost.join(user_locations, "user_id").join(centers, "dc_id")


def int_order_logistics_joined(shipped: DataFrame) -> DataFrame:
    """Select each order item's price, unit cost, customer location and distribution center."""
    return shipped.select(
        "order_id",
        "product_id",
        "sale_price",
        "product_cost",
        "user_lat",
        "user_lng",
        "dc_lat",
        "dc_lng",
        "dc_name",
    )


def fct_logistics_optimization(
    shipped: DataFrame, tariff: ShippingRate = STANDARD_SHIPPING_RATE
) -> DataFrame:
    """Add each item's distance, estimated shipping cost and net margin (an amount, not a ratio)."""
    distance = great_circle_km("user_lat", "user_lng", "dc_lat", "dc_lng")
    margin = col("sale_price") - col("product_cost") - col("estimated_shipping_cost")
    return (
        shipped.withColumn("distance_km", distance)
        .withColumn("estimated_shipping_cost", tariff.cost(col("distance_km")))
        .withColumn("net_profit_margin", F.round(margin, 2))
    )
