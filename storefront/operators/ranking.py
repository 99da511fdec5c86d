"""Top-N rows and exact percentiles per key, without sorting all of a key's rows in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from storefront.operators.ordered import OrderedGroups


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each input partition before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct non-null value, with any additional ``aggregates``.

    Three columns count the key's rows: ``equal`` to the value, ``below`` it, and in ``total``.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"), *aggregates)
    )
    frequency = col("equal")
    return (
        OrderedGroups.of(histogram, keys, [value_col])
        .running_sum(at_most=frequency)
        .total(total=frequency)
        .derive(below=col("at_most") - frequency)
        .rows()
        .drop("at_most")
    )


def percentile_of_distribution(value_col: str, quantile: float) -> Column:
    """Aggregate a ``value_distribution`` into an exact, linearly interpolated percentile."""
    position = (col("total") - 1) * quantile

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col(value_col)))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its count of non-null ``values`` and the named percentiles.

    Avoids Spark's ``percentile``, which collects all of a key's values in one aggregation buffer.
    """
    return (
        value_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("equal").alias("values"),
            *(
                percentile_of_distribution(value_col, q).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
