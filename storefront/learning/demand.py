"""Forecast daily units sold per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from storefront.functions.money import sum_or_zero
from storefront.functions.times import day_of
from storefront.sources.scratch import materialize

BASELINE_DAYS = 28

# Weight of each week's sales relative to the following week.
WEEKLY_DECAY = 0.9


def forecast_demand(
    inventory: DataFrame, cut_off: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily demand from the cut-off, alongside actual sales and a trailing-mean baseline.

    A category's forecast is its exponentially smoothed weekly sales, allocated by the shop-wide
    day-of-week seasonality. A single category's sales are too sparse to estimate that seasonality.
    """
    sales = materialize(_aggregate_daily_sales(inventory, cut_off))
    history = sales.filter(col("day") < cut_off)
    weekday_share = get(lit(_compute_weekday_shares(history)), F.weekday("day"))
    forecast_dates = sequence(lit(cut_off), lit(cut_off + timedelta(horizon_days - 1)))
    return (
        _estimate_category_levels(history, cut_off)
        .withColumn("day", explode(forecast_dates))
        .join(sales, ["product_category", "day"], "left")
        .select(
            "product_category",
            col("day").alias("forecast_date"),
            zeroifnull("units").alias("actual_units"),
            "baseline_units",
            (col("weekly_units") * weekday_share).alias("predicted_units"),
        )
    )


def _aggregate_daily_sales(inventory: DataFrame, cut_off: date) -> DataFrame:
    """Count the ``units`` sold per category and ``day``, and those ``known`` as of the cut-off.

    ``known`` excludes units received on or after the cut-off, even if their sale date is earlier.
    """
    late_units = count_if(day_of("created_at") >= cut_off)
    return (
        inventory.filter(col("product_category").isNotNull())
        .groupBy("product_category", day_of("sold_at").alias("day"))
        .agg(count("sold_at").alias("units"), (count("*") - late_units).alias("known"))
        .filter("units > 0")
    )


def _compute_weekday_shares(history: DataFrame) -> list[float]:
    """Return each day's share of weekly sales, Monday to Sunday."""
    units_by_weekday = dict(
        history.groupBy(F.weekday("day")).agg(F.sum("known")).collect()
    )
    # Add-one (Laplace) smoothing avoids zero shares when the history is short.
    smoothed_units = [units_by_weekday.get(weekday, 0) + 1 for weekday in range(7)]
    return [units / sum(smoothed_units) for units in smoothed_units]


def _estimate_category_levels(history: DataFrame, cut_off: date) -> DataFrame:
    """Compute each category's smoothed ``weekly_units`` and its trailing daily mean."""
    age_days = datediff(lit(cut_off), "day")
    weight = F.pow(WEEKLY_DECAY, floor((age_days - 1) / 7))
    # Sum the weights of all weeks since the first sale, including weeks with no sales.
    oldest_weight = F.min(when(col("known") > 0, weight))
    total_weight = (1 - oldest_weight * WEEKLY_DECAY) / (1 - WEEKLY_DECAY)
    recent_units = sum_or_zero(when(age_days <= BASELINE_DAYS, col("units")))
    return history.groupBy("product_category").agg(
        zeroifnull(F.sum(col("known") * weight) / total_weight).alias("weekly_units"),
        (recent_units / BASELINE_DAYS).alias("baseline_units"),
    )
