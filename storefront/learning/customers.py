"""Customer revenue prediction, churn prediction and segmentation.

Predictive models are trained on features as of one horizon before the cut-off, labelled with the
outcomes from then until the cut-off. They are then applied to the features as of the cut-off.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from storefront.analytics.customers import compute_rfm_values
from storefront.functions.money import from_cents, sum_or_zero
from storefront.learning.fitting import (
    fit_regressor,
    train_classifier,
    with_probability,
)
from storefront.models.sales import get_purchases
from storefront.sources.scratch import materialize, new_scratch_path

REVENUE_FEATURES = ["recent_visits", "lasting_visits", "lasting_spend"]
CHURN_FEATURES = ["recent_visits", "lasting_visits", "recency_days", "tenure_days"]

# Short- and long-term half-lives for the exponential decay of each purchase day's weight.
RECENT_HALF_LIFE_DAYS = 45
LASTING_HALF_LIFE_DAYS = 180


def _aggregate_daily_spend(order_items: DataFrame) -> DataFrame:
    """Sum spend per customer and purchase date."""
    grouped = get_purchases(order_items).groupBy("user_id", "order_date")
    return materialize(grouped.agg(sum_or_zero("cents").alias("cents")))


def _build_feature_snapshot(
    daily_spend: DataFrame, cut_off: date, end_date: date
) -> DataFrame:
    """Build existing customers' features as of the cut-off, with labels up to ``end_date``."""
    age_days = datediff(lit(cut_off), "order_date")
    cents = col("cents")
    is_past = age_days > 0

    def decayed_sum(value: Column | int, half_life: int) -> Column:
        return F.sum(when(is_past, F.pow(0.5, age_days / half_life) * value))

    return (
        daily_spend.filter(col("order_date") < end_date)
        .groupBy("user_id")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            decayed_sum(1, RECENT_HALF_LIFE_DAYS).alias("recent_visits"),
            decayed_sum(1, LASTING_HALF_LIFE_DAYS).alias("lasting_visits"),
            decayed_sum(from_cents(cents), LASTING_HALF_LIFE_DAYS).alias(
                "lasting_spend"
            ),
            from_cents(sum_or_zero(when(is_past, cents))).alias("past_revenue"),
            from_cents(sum_or_zero(when(~is_past, cents))).alias("actual_revenue"),
            bool_and(is_past).alias("churned"),
        )
        .filter(col("recency_days").isNotNull())
    )


def _build_train_and_test_snapshots(
    order_items: DataFrame, cut_off: date, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test snapshots; the training label window ends at the cut-off."""
    daily_spend = _aggregate_daily_spend(order_items)
    horizon = end_date - cut_off
    return _build_feature_snapshot(
        daily_spend, cut_off - horizon, cut_off
    ), _build_feature_snapshot(daily_spend, cut_off, end_date)


def predict_revenue(order_items: DataFrame, cut_off: date, end_date: date) -> DataFrame:
    """Return each existing customer's predicted and actual revenue in ``[cut_off, end_date)``."""
    train_df, test_df = _build_train_and_test_snapshots(order_items, cut_off, end_date)
    # Downweight frequent buyers, whose variance is higher, so a reseller cannot dominate the fit.
    weight = 1 / (1 + col("lasting_visits"))
    model = fit_regressor(train_df, REVENUE_FEATURES, col("actual_revenue"), weight)
    predicted = greatest("prediction", lit(0.0)).alias("predicted_revenue")
    return model.transform(test_df).select(
        "user_id", "past_revenue", "actual_revenue", predicted
    )


def predict_churn(order_items: DataFrame, cut_off: date, end_date: date) -> DataFrame:
    """Score and label existing customers for churn: no purchases in ``[cut_off, end_date)``."""
    train_df, test_df = _build_train_and_test_snapshots(order_items, cut_off, end_date)
    log_cols = {f"log_{name}": log1p(name) for name in CHURN_FEATURES}
    model_path = new_scratch_path(order_items.sparkSession)
    train_classifier(
        train_df.withColumns(log_cols), list(log_cols), col("churned"), model_path
    )
    scored = with_probability(
        test_df.withColumns(log_cols), model_path, "churn_probability"
    )
    return scored.select("user_id", "recency_days", "churned", "churn_probability")


def cluster_customers(order_items: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, frequency and spend."""
    rfm = compute_rfm_values(order_items)
    log_cols = {
        f"log_{name}": log1p(greatest(name, lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    count, *stddevs = rfm.select(
        F.count("*"), *map(stddev_pop, log_cols.values())
    ).first()
    if not count:
        return rfm.withColumn("cluster_id", lit(0))
    # Mean-centring does not affect distances, so the features only need scaling.
    scaled_cols = {
        name: log_cols[name] / (std or 1.0) for name, std in zip(log_cols, stddevs)
    }
    assembler = VectorAssembler(inputCols=list(scaled_cols), outputCol="features")
    features_df = assembler.transform(rfm.withColumns(scaled_cols))
    model = KMeans(k=num_clusters, seed=0, tol=0.01, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).select(*rfm.columns, "cluster_id")
