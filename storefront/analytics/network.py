"""Distribution network what-if analysis: nearest-center fulfillment and center relocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hypot, isnull

from storefront.functions.geo import great_circle_km, vector_to_lat_lng, unit_vector
from storefront.functions.money import from_cents, sum_or_zero, to_cents
from storefront.models.logistics import (
    STANDARD_SHIPPING_RATE,
    ShippingRate,
    deduplicate_locations,
)
from storefront.models.sales import is_revenue_item
from storefront.operators.nearest import with_nearest_site
from storefront.sources.scratch import materialize

_AXES = ("x", "y", "z")


def compute_nearest_center_savings(
    margins: DataFrame, centers: DataFrame, rate: ShippingRate = STANDARD_SHIPPING_RATE
) -> DataFrame:
    """Compute savings from shipping via the nearest center, per (actual, nearest) center pair.

    Stock availability is ignored. Distance ties are broken by smallest id, then name, nulls last.
    """
    sites = centers.dropna(subset=["dc_lat", "dc_lng"]).select(
        isnull("dc_id").alias("lacks_id"),
        "dc_id",
        isnull("dc_name").alias("lacks_name"),
        "dc_name",
        "dc_lat",
        "dc_lng",
    )
    geocoded_items = margins.dropna(subset=["user_lat", "user_lng", "dc_lat", "dc_lng"])
    routes = geocoded_items.groupBy("user_lat", "user_lng", "dc_name").agg(
        count("*").alias("items"),
        F.sum(to_cents("estimated_shipping_cost")).alias("cents"),
    )
    routes = with_nearest_site(
        routes.withColumns(unit_vector("user_lat", "user_lng")),
        sites.withColumns(unit_vector("dc_lat", "dc_lng")),
    )
    nearest_km = great_circle_km("user_lat", "user_lng", "site.dc_lat", "site.dc_lng")
    actual_cents = F.sum("cents")
    nearest_cents = F.sum(col("items") * to_cents("nearest_cost"))
    return (
        routes.withColumn("nearest_cost", rate.cost(nearest_km))
        .groupBy("dc_name", col("site.dc_name").alias("nearest_dc_name"))
        .agg(
            F.sum("items").alias("item_count"),
            from_cents(actual_cents).alias("shipping_cost"),
            from_cents(nearest_cents).alias("nearest_cost"),
            from_cents(actual_cents - nearest_cents).alias("saving"),
        )
    )


def relocate_centers(
    order_items: DataFrame, users: DataFrame, centers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Optimize center locations using demand-weighted spherical k-means.

    Returns each center's new coordinates, assigned item count and mean distance. Demand is
    pre-aggregated to one weighted point per location, so high-volume resellers do not cause skew.
    """
    demand = materialize(_aggregate_demand_by_location(order_items, users))
    initial_sites = deduplicate_locations(centers, "dc_id", "dc_lat", "dc_lng")
    centroids = materialize(
        initial_sites.withColumns(unit_vector("dc_lat", "dc_lng")).select(
            "dc_id", *_AXES
        )
    )
    for _ in range(iterations):
        centroids = materialize(_update_centroids(demand, centroids))

    lat, lng = vector_to_lat_lng()
    centroids = centroids.withColumns({"new_lat": lat, "new_lng": lng})
    distance_km = great_circle_km(
        "user_lat", "user_lng", "site.new_lat", "site.new_lng"
    )
    assignments = with_nearest_site(demand, centroids).select(
        "site.*", "items", distance_km.alias("km")
    )
    mean_km = F.sum(col("items") * col("km")) / F.sum("items")
    return (
        assignments.unionByName(centroids, allowMissingColumns=True)
        .groupBy("dc_id", "new_lat", "new_lng")
        .agg(
            sum_or_zero("items").alias("item_count"),
            F.round(mean_km, 3).alias("mean_distance_km"),
        )
    )


def _aggregate_demand_by_location(
    order_items: DataFrame, users: DataFrame
) -> DataFrame:
    """Count revenue-generating ``items`` per customer location."""
    item_counts = (
        order_items.filter(is_revenue_item())
        .groupBy("user_id")
        .agg(count("*").alias("bought"))
    )
    user_locations = users.select("user_id", "user_lat", "user_lng").dropna()
    return (
        user_locations.groupBy(*user_locations.columns)
        .count()
        .join(item_counts, "user_id")
        .groupBy("user_lat", "user_lng")
        .agg(F.sum(col("bought") * col("count")).alias("items"))
        .withColumns(unit_vector("user_lat", "user_lng"))
    )


def _update_centroids(demand: DataFrame, centroids: DataFrame) -> DataFrame:
    """Set each centroid to the normalized weighted sum of its assigned demand points.

    Centroids with no assigned points or a zero vector sum are unchanged.
    """
    weighted_vectors = with_nearest_site(demand, centroids).selectExpr(
        "site.*", *(f"{axis} * items AS pull_{axis}" for axis in _AXES)
    )
    return (
        weighted_vectors.unionByName(centroids, allowMissingColumns=True)
        .groupBy("dc_id", *_AXES)
        .agg(*(F.sum(f"pull_{axis}").alias(f"pull_{axis}") for axis in _AXES))
        .withColumn("pull", hypot(hypot("pull_x", "pull_y"), "pull_z"))
        .selectExpr(
            "dc_id",
            *(
                f"coalesce(try_divide(pull_{axis}, pull), {axis}) AS {axis}"
                for axis in _AXES
            ),
        )
    )
