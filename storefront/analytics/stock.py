"""Stock on hand and stock turnover per distribution center."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from storefront.functions.money import from_cents, sum_or_zero, to_cents
from storefront.functions.times import day_of
from storefront.operators.projection import select_with_pushdown_barrier
from storefront.sources.scratch import materialize


def _get_valid_stock_periods(inventory: DataFrame) -> DataFrame:
    """Return receipt and sale dates, dropping units with no receipt date or sold before it."""
    units = select_with_pushdown_barrier(
        inventory, "dc_id", "product_category", "created_at", "sold_at", "cost"
    )
    has_valid_dates = coalesce("sold_at", "created_at") >= col("created_at")
    return units.filter(has_valid_dates).select(
        "dc_id",
        "product_category",
        day_of("created_at").alias("came"),
        day_of("sold_at").alias("went"),
        zeroifnull(to_cents("cost")).alias("cents"),
    )


def compute_stock_turnover(inventory: DataFrame, year: int) -> DataFrame:
    """Compute annual turnover (cost of goods sold / average stock value) by center and category."""
    start = date(year, 1, 1)
    end = date(year + 1, 1, 1)
    # least() ignores the null sale date of unsold units, so they count as held through year end.
    days_held = datediff(least("went", lit(end)), greatest("came", lit(start)))
    cent_days = F.sum(col("cents") * greatest(days_held, lit(0)))
    is_sold_in_year = F.year("went") == year
    category_metrics = (
        _get_valid_stock_periods(inventory)
        .groupBy("dc_id", "product_category")
        .agg(
            count_if(is_sold_in_year).alias("units_sold"),
            from_cents(sum_or_zero(when(is_sold_in_year, col("cents")))).alias(
                "cost_of_goods"
            ),
            (from_cents(cent_days) / (end - start).days).alias("average_stock_value"),
        )
    )
    avg_value = col("average_stock_value")
    return category_metrics.withColumn(
        "turnover", when(avg_value > 0, col("cost_of_goods") / avg_value)
    )


def compute_stock_on_hand(inventory: DataFrame) -> DataFrame:
    """Compute daily receipts, sales, stock on hand and stock value per distribution center."""
    is_receipt = col("is_sale") == 0
    movement_dates = posexplode(array("came", "went")).alias("is_sale", "stock_date")
    movements = materialize(
        _get_valid_stock_periods(inventory)
        .select("dc_id", "cents", movement_dates)
        .filter(col("stock_date").isNotNull())
        .groupBy("dc_id", "stock_date")
        .agg(
            count_if(is_receipt).alias("received"),
            count_if(~is_receipt).alias("sold"),
            F.sum(when(is_receipt, col("cents")).otherwise(-col("cents"))).alias(
                "cents"
            ),
        )
    )
    date_bounds = movements.select(F.min("stock_date"), F.max("stock_date")).first()
    calendar = sequence(*(lit(day).cast("date") for day in date_bounds))
    date_spine = (
        movements.select("dc_id").distinct().withColumn("stock_date", explode(calendar))
    )
    running_window = Window.partitionBy("dc_id").orderBy("stock_date")
    return (
        movements.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("dc_id", "stock_date")
        .agg(*(sum_or_zero(name).alias(name) for name in ("received", "sold", "cents")))
        .select(
            "dc_id",
            "stock_date",
            "received",
            "sold",
            F.sum(col("received") - col("sold")).over(running_window).alias("on_hand"),
            from_cents(F.sum("cents").over(running_window)).alias("stock_value"),
        )
    )
