"""Projections that evaluate expensive columns only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns while blocking predicate pushdown, for columns both filtered on and reused.

    Spark pushes a filter below a projection by inlining each referenced column's expression, so a
    timestamp may be parsed several times per row. A generator prevents this but also blocks column
    pruning, so select only the columns that are needed.
    """
    return df.select(inline(array(struct(*columns))))
