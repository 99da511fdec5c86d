"""Skew-aware window functions over ordered groups of any size.

A Spark window sorts each group in one task, which stalls when a crawler or a reseller accounts for
a third of the rows. Here ordinary groups still use a plain window, but hot groups are
range-partitioned into consecutive slices. Each slice is windowed independently and then combined
with a carry value from the other slices. Slice boundaries follow the data distribution rather than
fixed time intervals, so slices stay balanced whether the rows span years, fall within one second
or have no timestamp.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from storefront.operators.skew import build_hot_key_predicate, get_shuffle_partitions
from storefront.sources.scratch import materialize

_HOT = "in_hot_group"
_SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class _DecomposableWindowFunction:
    """A window function that can be computed per slice and then merged.

    ``over_rows`` applies the function to a whole group or to one slice.
    ``summarize_slice`` aggregates a slice into the summary that other slices need.
    ``over_slices`` computes each slice's carry value from those summaries.
    ``combine`` merges a row's slice-local result with the carry value.
    """

    over_rows: Callable[[Column, WindowSpec], Column]
    summarize_slice: Callable[[Column, Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _last_non_null_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_through(frame_end: int) -> Callable[[Column, WindowSpec], Column]:
    frame = (Window.unboundedPreceding, frame_end)
    return lambda value, window: F.sum(value).over(window.rowsBetween(*frame))


_PREVIOUS = _DecomposableWindowFunction(
    # Wrap in a struct to distinguish a null value in the previous row from no previous row.
    over_rows=lambda value, window: lag(struct(value.alias("value"))).over(window),
    summarize_slice=lambda value, position: struct(
        max_by(value, position).alias("value")
    ),
    over_slices=lambda last_value, window: lag(last_value).over(window),
    combine=lambda local, carry: coalesce(local, carry)["value"],
)
_LAST_NON_NULL = _DecomposableWindowFunction(
    over_rows=_last_non_null_before,
    summarize_slice=lambda value, position: max_by(
        value, when(value.isNotNull(), position)
    ),
    over_slices=_last_non_null_before,
    combine=coalesce,
)
_RUNNING_SUM = _DecomposableWindowFunction(
    over_rows=_sum_through(Window.currentRow),
    summarize_slice=lambda value, position: F.sum(value),
    over_slices=_sum_through(-1),
    combine=lambda local, carry: coalesce(local + carry, local, carry),
)
_TOTAL = _DecomposableWindowFunction(
    over_rows=_sum_through(Window.unboundedFollowing),
    summarize_slice=lambda value, position: F.sum(value),
    over_slices=_sum_through(Window.unboundedFollowing),
    combine=lambda local, carry: coalesce(carry, local),
)


def _window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = desc_nulls_first if backwards else asc_nulls_last
    return Window.partitionBy(*keys).orderBy(*map(direction, order_by))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group. Methods add one column per keyword.

    All columns added to ordinary groups share one shuffle and one sort per direction::

        OrderedGroups.of(payments, ["account"], ["paid_at", "id"]).running_sum(
            balance=F.col("cents")
        ).rows()
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slices_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_key: Sequence[str] = (),
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``; ``order_by`` is ascending, nulls last, and should have no ties.

        Large inputs are sampled eagerly by ``build_hot_key_predicate``. The input is materialized
        only if it has a hot key, with hot rows stored separately because slicing rereads them.
        """
        is_hot = build_hot_key_predicate(df, keys, row_key)
        if is_hot is None:
            return cls(keys, order_by, df)
        flagged = materialize(
            df.withColumn(_HOT, is_hot.cast("int")), partition_by=_HOT
        )
        ordinary, hot = (
            flagged.filter(col(_HOT) == flag).drop(_HOT) for flag in (0, 1)
        )
        sort_order = [asc_nulls_last(name) for name in (*keys, *order_by)]
        sliced = (
            hot.repartitionByRange(get_shuffle_partitions(df), *sort_order)
            .sortWithinPartitions(*sort_order)
            .withColumn(_SLICE, spark_partition_id())
            .withColumn(_POSITION, monotonically_increasing_id())
        )
        # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
        return cls(keys, order_by, ordinary, materialize(sliced))

    def previous(self, **columns: Column) -> "OrderedGroups":
        """Add the previous row's value (lag), or null for a group's first row."""
        return self._add(_PREVIOUS, columns)

    def last_known(self, **columns: Column) -> "OrderedGroups":
        """Add the last non-null value before the current row."""
        return self._add(_LAST_NON_NULL, columns)

    def next_known(self, **columns: Column) -> "OrderedGroups":
        """Add the first non-null value after the current row."""
        return self._add(_LAST_NON_NULL, columns, backwards=True)

    def running_sum(self, **columns: Column) -> "OrderedGroups":
        """Add the cumulative sum up to and including the current row."""
        return self._add(_RUNNING_SUM, columns)

    def total(self, **columns: Column) -> "OrderedGroups":
        """Add the sum over the whole group."""
        return self._add(_TOTAL, columns)

    def derive(self, **columns: Column) -> "OrderedGroups":
        """Add columns computed from the current row only."""
        sliced = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, ordinary=self.ordinary.withColumns(columns), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows with the added columns, in no particular order."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE, _POSITION))

    def _add(
        self,
        function: _DecomposableWindowFunction,
        columns: Mapping[str, Column],
        backwards: bool = False,
    ) -> "OrderedGroups":
        window = _window(self.keys, self.order, backwards)
        null_carry = lit(None)
        results = {
            name: function.combine(function.over_rows(value, window), null_carry)
            for name, value in columns.items()
        }
        sliced = (
            None
            if self.sliced is None
            else self._add_to_slices(function, columns, backwards)
        )
        return replace(
            self,
            ordinary=self.ordinary.withColumns(results),
            sliced=sliced,
            slices_shuffled=True,
        )

    def _add_to_slices(
        self,
        function: _DecomposableWindowFunction,
        columns: Mapping[str, Column],
        backwards: bool,
    ) -> DataFrame:
        slice_key = [*self.keys, _SLICE]
        df = self.sliced
        if not self.slices_shuffled:
            df = df.repartitionById(get_shuffle_partitions(df), _SLICE)
        slice_window = _window(slice_key, [_POSITION], backwards)
        local_results = {
            name: function.over_rows(value, slice_window)
            for name, value in columns.items()
        }
        carry = col("_carry")
        join_condition = [col(name).eqNullSafe(carry[name]) for name in slice_key]
        # Safe to broadcast: the slice and hot key counts are each at most the shuffle partitions.
        return (
            df.withColumns(local_results)
            .join(
                broadcast(self._carries(function, columns, backwards)),
                join_condition,
                "left",
            )
            .withColumns(
                {name: function.combine(col(name), carry[name]) for name in columns}
            )
            .drop("_carry")
        )

    def _carries(
        self,
        function: _DecomposableWindowFunction,
        columns: Mapping[str, Column],
        backwards: bool,
    ) -> DataFrame:
        """Return one ``_carry`` struct per hot group slice, with its key and carry values."""
        slice_key = [*self.keys, _SLICE]
        position = -col(_POSITION) if backwards else col(_POSITION)
        summaries = self.sliced.groupBy(*slice_key).agg(
            *(
                function.summarize_slice(columns[name], position).alias(name)
                for name in columns
            )
        )
        group_window = _window(self.keys, [_SLICE], backwards)
        carry_cols = [
            function.over_slices(col(name), group_window).alias(name)
            for name in columns
        ]
        # Materialize so that each added column does not double the size of the query plan.
        return materialize(
            summaries.select(struct(*slice_key, *carry_cols).alias("_carry"))
        )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return (
        OrderedGroups.of(df, keys, order_by).running_sum(**{output_col: lit(1)}).rows()
    )
