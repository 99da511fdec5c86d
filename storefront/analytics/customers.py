"""Customer profiles, RFM scores, cohort retention and segment history.

Per-customer windows run on daily or monthly aggregates, so window partition size is bounded by
the date range rather than the number of items purchased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    first,
    lag,
    lead,
    lit,
    months_between,
    when,
)

from storefront.functions.money import from_cents, sum_or_zero, to_cents
from storefront.functions.text import id_from_text
from storefront.functions.times import month_of
from storefront.models.customers import value_segment
from storefront.models.sales import is_revenue_item, is_returned, get_purchases
from storefront.models.sessions import SESSION_ORDER, sessionize
from storefront.operators.ranking import percentile_of_distribution, value_distribution
from storefront.sources.scratch import materialize

SCORE_LEVELS = 5


def build_customer_profiles(
    users: DataFrame, orders: DataFrame, order_items: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one row per user with order, revenue, return and browsing metrics.

    Each source is aggregated to one row per user before joining. All click ``events`` are
    sessionized, because dropping anonymous events could split a customer's session.
    """
    sessionized = sessionize(events.select("raw_session_id", *SESSION_ORDER, "user_id"))
    order_stats = orders.groupBy("user_id").agg(
        count_distinct("order_id").alias("orders_placed")
    )
    spend_stats = order_items.groupBy("user_id").agg(
        F.sum(when(is_revenue_item(), to_cents("sale_price"))).alias("cents"),
        count_if(is_returned()).alias("returned_items"),
    )
    browsing_stats = sessionized.groupBy(id_from_text("user_id").alias("user_id")).agg(
        count("*").alias("click_events"),
        count_distinct("enhanced_session_id").alias("sessions"),
        F.max("event_ts").alias("last_seen_ts"),
    )
    profiles = users.select("user_id").dropna().distinct()
    for stats in (order_stats, spend_stats, browsing_stats):
        profiles = profiles.join(stats, "user_id", "left")
    return profiles.fillna(0).select(
        "user_id",
        "orders_placed",
        from_cents("cents").alias("lifetime_revenue"),
        value_segment(col("cents")),
        "returned_items",
        "click_events",
        "sessions",
        "last_seen_ts",
    )


def summarize_segments(customer_orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue and median revenue by country and value segment."""
    group_cols = ["country", "customer_segment"]
    customers = customer_orders.withColumn("cents", to_cents("lifetime_revenue"))
    distribution = value_distribution(
        customers, group_cols, "cents", F.sum("total_orders").alias("orders")
    )
    segments = distribution.groupBy(*group_cols).agg(
        F.sum("equal").alias("customers"),
        F.sum("orders").alias("total_orders"),
        from_cents(F.sum(col("cents") * col("equal"))).alias("revenue"),
        from_cents(percentile_of_distribution("cents", 0.5)).alias("median_revenue"),
    )
    country_total = F.sum("customers").over(Window.partitionBy("country"))
    return segments.withColumn("customer_share", col("customers") / country_total)


def compute_rfm_values(order_items: DataFrame) -> DataFrame:
    """Compute recency, frequency (order count) and monetary value (spend) per customer.

    Recency is the number of days from the customer's last purchase to the latest in the dataset.
    """
    customers = materialize(
        get_purchases(order_items)
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_date"),
            count_distinct("order_id").alias("frequency"),
            from_cents(sum_or_zero("cents")).alias("monetary"),
        )
    )
    as_of_date = lit(customers.select(F.max("last_date")).first()[0]).cast("date")
    recency = datediff(as_of_date, "last_date").alias("recency_days")
    return customers.select("user_id", recency, "frequency", "monetary")


def compute_rfm_scores(order_items: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 by percentile rank on each ``compute_rfm_values`` metric.

    The rank is the share of customers with a strictly worse value. Only the minimum value for each
    score is collected, which avoids a single-partition ranking and a join back to the ranks.
    """
    rfm = compute_rfm_values(order_items)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = rfm.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    unpivoted = values.unpivot([], None, "score_name", "merit")
    level = expr(f"1 + {SCORE_LEVELS} * below div total").alias("level")
    # Safe to collect: there is at most one threshold per metric and score level.
    thresholds = (
        value_distribution(unpivoted, ["score_name"], "merit")
        .groupBy("score_name", level)
        .agg(F.min("merit").alias("least_merit"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        qualifying_levels = (
            when(metrics[name] >= threshold.least_merit, threshold.level)
            for threshold in thresholds
            if threshold.score_name == name
        )
        return array_max(array(lit(1), *qualifying_levels))

    return rfm.withColumns({name: compute_score(name) for name in metrics})


def compute_cohort_retention(order_items: DataFrame) -> DataFrame:
    """Compute monthly retention, revenue and cumulative spend per user by first-purchase cohort."""
    cohort_activity = (
        get_purchases(order_items)
        .groupBy("user_id", month_of("order_date").alias("month"))
        .agg(sum_or_zero("cents").alias("cents"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_users"), F.sum("cents").alias("cents"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_users").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
        from_cents("cents").alias("revenue"),
        (from_cents(F.sum("cents").over(cohort_window)) / cohort_size).alias(
            "value_per_user"
        ),
    )


def build_segment_history(order_items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer segments. Current rows have a null ``valid_to``."""
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    segment = col("customer_segment")
    return (
        get_purchases(order_items)
        .groupBy("user_id", col("order_date").alias("valid_from"))
        .agg(sum_or_zero("cents").alias("cents"))
        .withColumn("cents", F.sum("cents").over(user_window))
        .select("*", value_segment(col("cents")))
        .withColumn("moved", ~segment.eqNullSafe(lag(segment).over(user_window)))
        .filter("moved")
        .select(
            "user_id",
            "valid_from",
            lead("valid_from").over(user_window).alias("valid_to"),
            segment,
            from_cents("cents").alias("revenue_at_entry"),
        )
    )
