"""Revenue reports by date, category and product."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc_nulls_first,
    grouping_id,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    unix_date,
    when,
)

from storefront.functions.money import from_cents, sum_or_zero, to_cents
from storefront.models.logistics import get_product_labels
from storefront.models.sales import (
    is_revenue_item,
    is_returned,
    get_revenue_items,
    return_rate_pct,
)
from storefront.operators.cooccurrence import find_frequent_pairs
from storefront.operators.skew import skew_aware_join
from storefront.sources.scratch import materialize

WEEK, FOUR_WEEKS = 7, 28


def get_latest_days(
    daily_sales: DataFrame, revenue: DataFrame, num_days: int = 30
) -> DataFrame:
    """Union the latest rows of the two daily fact tables, ranking null dates first."""

    def select_latest(
        model_name: str, df: DataFrame, date_col: str, *metric_cols: str
    ) -> DataFrame:
        date_desc = desc_nulls_first(date_col)
        return (
            df.orderBy(date_desc)
            .limit(num_days)
            .select(
                lit(model_name).alias("model_name"),
                row_number().over(Window.orderBy(date_desc)).alias("day_rank"),
                col(date_col).alias("report_day"),
                "total_orders",
                *metric_cols,
            )
        )

    latest_sales = select_latest(
        "fct_daily_sales",
        daily_sales,
        "sales_date",
        "unique_customers",
        "previous_day_orders",
    )
    latest_revenue = select_latest(
        "fct_revenue_performance",
        revenue,
        "report_date",
        "net_revenue",
        "return_rate_pct",
    )
    return latest_sales.unionByName(latest_revenue, allowMissingColumns=True)


def compute_rolling_revenue(order_items: DataFrame) -> DataFrame:
    """Compute a gap-filled daily series of rolling 7- and 28-day revenue and 28-day buyers.

    Each purchase marks its buyer active for 28 days or until their next purchase. The exact
    distinct count is then a running sum of interval starts minus interval ends, which avoids
    exploding each purchase into 28 windows.
    """
    daily_series = _fill_missing_days(_compute_daily_deltas(order_items))

    def trailing_sum(column: str, frame_start: int) -> Column:
        return F.sum(column).over(
            _calendar_window().rowsBetween(frame_start, Window.currentRow)
        )

    return daily_series.select(
        date_from_unix_date("day").alias("report_day"),
        from_cents("cents").alias("revenue"),
        from_cents(trailing_sum("cents", 1 - WEEK)).alias("revenue_7d"),
        from_cents(trailing_sum("cents", 1 - FOUR_WEEKS)).alias("revenue_28d"),
        trailing_sum("buyer_change", Window.unboundedPreceding).alias("buyers_28d"),
    )


def _calendar_window() -> WindowSpec:
    """Return an unpartitioned window ordered by day; one row per day keeps it small."""
    return Window.orderBy("day")


def _compute_daily_deltas(order_items: DataFrame) -> DataFrame:
    """Compute revenue and the net change in 28-day active buyers per ``day``."""
    day = col("day")
    buyer_days = (
        get_revenue_items(order_items)
        .groupBy("user_id", unix_date("order_date").alias("day"))
        .agg(F.sum("cents").alias("cents"))
        .filter(day.isNotNull())
    )
    next_purchase = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    intervals = buyer_days.withColumn("until", least(next_purchase, day + FOUR_WEEKS))
    endpoints = posexplode(array(day, "until")).alias("is_end", "day")
    is_start = col("is_end") == 0
    user_id = col("user_id")
    start_count = count(when(is_start, user_id))
    end_count = count(when(~is_start, user_id))
    return (
        intervals.select(user_id, "cents", endpoints)
        .groupBy(day)
        .agg(
            sum_or_zero(when(is_start, col("cents"))).alias("cents"),
            (start_count - end_count).alias("buyer_change"),
            bool_or(is_start).alias("has_sales"),
        )
    )


def _fill_missing_days(deltas: DataFrame) -> DataFrame:
    """Zero-fill missing days and truncate the series at the last day with sales."""
    day = col("day")
    day_range = sequence(day, coalesce(lead(day).over(_calendar_window()) - 1, day))
    last_sale_day = F.max(when(col("has_sales"), day)).over(Window.partitionBy())
    is_gap_day = col("days_since_change") > 0
    return (
        deltas.withColumns({"days": day_range, "last_sale_day": last_sale_day})
        .drop("day")
        .select("*", posexplode("days").alias("days_since_change", "day"))
        .filter(day <= col("last_sale_day"))
        .select(
            day,
            when(is_gap_day, 0).otherwise(col("cents")).alias("cents"),
            when(is_gap_day, 0).otherwise(col("buyer_change")).alias("buyer_change"),
        )
    )


def build_category_rollup(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up revenue, returns and orders by department, category and brand, with all subtotals.

    ``rollup_level`` is the number of dimensions a row is grouped by. It distinguishes subtotal
    rows from groups whose dimension value is null.
    """
    dimensions = ["department", "category", "brand"]
    cents = to_cents("sale_price")
    items = order_items.select(
        "product_id",
        "order_id",
        when(is_revenue_item(), cents).alias("gross"),
        when(is_returned(), cents).alias("returned"),
    )
    gross_cents = sum_or_zero("gross")
    returned_cents = sum_or_zero("returned")
    return (
        skew_aware_join(items, get_product_labels(products), ["product_id"], "left")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("rollup_level"),
            count("*").alias("item_count"),
            count_distinct("order_id").alias("total_orders"),
            from_cents(gross_cents).alias("gross_revenue"),
            from_cents(returned_cents).alias("returned_value"),
            return_rate_pct(returned_cents, gross_cents).alias("return_rate_pct"),
        )
        .select(
            "rollup_level",
            *dimensions,
            "item_count",
            "total_orders",
            "gross_revenue",
            "returned_value",
            "return_rate_pct",
        )
    )


def find_products_bought_together(order_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift.

    Confidence is the fraction of one product's orders that also contain the other. Lift is the
    ratio of observed co-occurrence to that expected if the products were independent.
    """
    revenue_items = order_items.filter(is_revenue_item()).select(
        "order_id", "product_id"
    )
    basket_items = materialize(revenue_items.dropna().distinct().toDF("basket", "item"))
    pairs = materialize(find_frequent_pairs(basket_items))
    support = basket_items.groupBy("item").count()
    pairs_with_support = pairs
    for side in ("a", "b"):
        lookup = support.toDF(side, f"with_{side}")
        pairs_with_support = skew_aware_join(
            pairs_with_support, lookup, [side], keys_from=pairs
        )
    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    confidence_a = col("baskets") / col("with_a")
    return pairs_with_support.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "baskets",
        confidence_a.alias("confidence_a"),
        (col("baskets") / col("with_b")).alias("confidence_b"),
        (confidence_a * total_baskets / col("with_b")).alias("lift"),
    )
