"""Exact money arithmetic.

Amounts are stored as doubles but represent whole cents. They are summed as integers, so totals
have no floating-point error and do not depend on the order in which Spark aggregates partitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error, when

from storefront.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null if not finite.

    A finite magnitude of 1e16 or more raises an error, as sums would otherwise silently skip it.
    """
    amount = as_column(amount)
    overflow_error = raise_error("An amount is too large to be counted in cents")
    cents = (amount.try_cast("decimal(18,2)") * 100).cast("bigint")
    return coalesce(cents, when(F.abs(amount) < float("inf"), overflow_error))


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a currency amount."""
    return as_column(cents) / 100


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a column of amounts exactly, returning null if there are none."""
    return from_cents(F.sum(to_cents(amount)))
