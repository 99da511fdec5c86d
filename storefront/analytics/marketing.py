"""Channel attribution, product view conversion and trending products.

``events`` is ``staging.batch_events``, the batch export of page views.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from storefront.functions.text import id_from_float, page_path
from storefront.functions.times import month_of
from storefront.models.sales import is_revenue_item
from storefront.operators.ordered import OrderedGroups
from storefront.operators.projection import select_with_pushdown_barrier
from storefront.operators.ranking import top_n_per_key
from storefront.operators.skew import skew_aware_join
from storefront.sources.scratch import materialize

# Timestamp ties sort as window start, touchpoint, window end, making both bounds inclusive.
_OPENS, _TOUCH, _CLOSES = -1, 0, 1

# Orders with the same values in these columns share a lookback window.
_LOOKBACK_KEYS = ("user_id", "order_ts")


def attribute_orders(
    orders: DataFrame, events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the touchpoint count and first- and last-touch attribution for each order.

    Touchpoints are the customer's page views with a traffic source in the lookback window.
    Joining orders to views would produce a per-user Cartesian product, which explodes for
    resellers. Instead, window boundaries are unioned into the customer's timeline, where a running
    view count gives the total and the adjacent views give the first and last source.
    """
    orders = orders.select(
        "order_id", "user_id", col("created_at_ts").alias("order_ts")
    )
    boundaries = _build_lookback_boundaries(orders, lookback)
    timeline = _extract_touchpoints(events).unionByName(
        boundaries, allowMissingColumns=True
    )
    kind = col("kind")
    attribution = (
        OrderedGroups.of(timeline, ["user_id"], ["time", "kind", "source"])
        .running_sum(views_so_far=zeroifnull("views"))
        .last_known(touch_before=when(kind == _TOUCH, struct("time", "source")))
        .next_known(source_after=col("source"))
        .rows()
        .filter(kind != _TOUCH)
        .groupBy(*_LOOKBACK_KEYS)
        .agg(
            (F.max("views_so_far") - F.min("views_so_far")).alias("touches"),
            min_by("source_after", kind).alias("first_source"),
            max_by("touch_before.source", kind).alias("last_source"),
            max_by("touch_before.time", kind).alias("last_touch_ts"),
        )
        .filter("touches > 0")
    )
    return skew_aware_join(orders, attribution, _LOOKBACK_KEYS, "left").select(
        *orders.columns,
        zeroifnull("touches").alias("touches"),
        "first_source",
        "last_source",
        "last_touch_ts",
    )


def _extract_touchpoints(events: DataFrame) -> DataFrame:
    """Build timeline rows counting page views by non-null user, timestamp and traffic source."""
    views = select_with_pushdown_barrier(
        events.filter(col("user_id").isNotNull()),
        id_from_float("user_id").alias("user_id"),
        col("event_ts").alias("time"),
        col("traffic_source").alias("source"),
    )
    return (
        views.dropna()
        .groupBy(*views.columns)
        .agg(F.count("*").alias("views"), lit(_TOUCH).alias("kind"))
    )


def _build_lookback_boundaries(orders: DataFrame, lookback: timedelta) -> DataFrame:
    """Build timeline rows marking the start and end of each distinct lookback window."""
    order_ts = col("order_ts")
    boundary_ts = when(col("kind") == _OPENS, order_ts - lit(lookback)).otherwise(
        order_ts
    )
    windows = select_with_pushdown_barrier(orders, *_LOOKBACK_KEYS).dropna().distinct()
    return windows.withColumn("kind", explode(lit([_OPENS, _CLOSES]))).withColumn(
        "time", boundary_ts
    )


def compute_product_view_conversion(
    events: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute views, distinct viewers and view-to-purchase conversion per viewed product."""
    raw_product_id = regexp_extract("page_url", r"^/product/([0-9]{1,18})(?:\?|\z)", 1)
    views = events.filter(col("page_url").startswith("/product/")).select(
        raw_product_id.try_cast("bigint").alias("product_id"),
        "user_id",
        col("event_ts").alias("viewed_at"),
        lit(1).alias("views"),
    )
    sales = order_items.filter(is_revenue_item() & col("user_id").isNotNull()).select(
        "product_id",
        col("user_id").cast("double").alias("user_id"),
        col("created_at_ts").alias("bought_at"),
    )
    viewers = (
        views.unionByName(sales, allowMissingColumns=True)
        .groupBy("product_id", "user_id")
        .agg(
            F.sum("views").alias("views"),
            (F.max("bought_at") >= F.min("viewed_at")).alias("bought"),
        )
        .filter("views > 0 AND product_id IS NOT NULL")
    )
    product_totals = viewers.groupBy("product_id").agg(
        F.sum("views").alias("views"),
        F.count("user_id").alias("viewers"),
        count_if("bought").alias("buyers"),
    )
    return product_totals.withColumn("conversion_rate", try_divide("buyers", "viewers"))


def find_trending_products(events: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` most viewed product pages per month.

    Counts are exact: partial aggregation by page shuffles less data than merging per-task
    frequent-items sketches would, and avoids merging a whole month in a single task.
    """
    page_counts = materialize(
        events.filter(col("page_url").startswith("/product/"))
        .groupBy(
            month_of("event_ts").alias("view_month"),
            page_path("page_url").alias("page"),
        )
        .agg(F.count("event_ts").alias("estimated_views"))
        .filter("estimated_views > 0")
    )
    monthly_totals = page_counts.groupBy("view_month").agg(
        F.sum("estimated_views").alias("month_views")
    )
    sort_order = [desc("estimated_views"), asc("page")]
    return (
        top_n_per_key(page_counts, ["view_month"], sort_order, count, "page_rank")
        .join(monthly_totals, "view_month")
        .select("view_month", "page_rank", "page", "estimated_views", "month_views")
    )
