"""Declarative data quality tests for models. A test passes if it returns no failures."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from storefront.models.catalog import Models
from storefront.models.sales import ITEM_STATUSES
from storefront.operators.skew import skew_aware_join
from storefront.sources.scratch import materialize


@dataclass(frozen=True)
class DataTest(ABC):
    """Base class for a data quality test on one column of a model."""

    model: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def failures(self, models: Models) -> DataFrame:
        """Return one row per failure."""

    def _value_counts(self, df: DataFrame) -> DataFrame:
        non_null_rows = df.filter(col(self.column).isNotNull())
        return non_null_rows.groupBy(self.column).agg(count("*").alias("n_records"))


class RowTest(DataTest):
    """Base class for row-level tests. Row-level tests on the same model share a single scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def failures(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.fails())


class NotNull(RowTest):
    """Fails for each row with a null value."""

    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


class NonNegative(RowTest):
    """Fails for each row with a negative value."""

    name = "non_negative"

    def fails(self) -> Column:
        return col(self.column) < 0


class Unique(DataTest):
    """Fails for each value that occurs more than once. Nulls pass."""

    name = "unique"

    def failures(self, models: Models) -> DataFrame:
        return self._value_counts(models[self.model]).filter("n_records > 1")


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Fails for each distinct value that is not in ``values``. Nulls pass."""

    values: tuple[str, ...]
    name = "accepted_values"

    def failures(self, models: Models) -> DataFrame:
        return self._value_counts(
            models[self.model].filter(~col(self.column).isin(*self.values))
        )


@dataclass(frozen=True)
class Relationship(DataTest):
    """Fails for each row whose foreign key has no match in the parent model. Nulls pass."""

    parent: str
    parent_column: str
    name = "relationships"

    def failures(self, models: Models) -> DataFrame:
        children = models[self.model].filter(col(self.column).isNotNull())
        parents = models[self.parent].select(col(self.parent_column).alias(self.column))
        return skew_aware_join(children, parents, [self.column], "left_anti").select(
            children.columns
        )


PRIMARY_KEYS = {
    "stg_users": "user_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_products": "product_id",
    "stg_inventory_items": "inventory_item_id",
    "stg_distribution_centers": "dc_id",
}

KNOWN_ITEM_STATUS = AcceptedValues("stg_order_items", "item_status", ITEM_STATUSES)
NO_NEGATIVE_REVENUE = NonNegative("int_customer_orders", "lifetime_revenue")

DECLARED_TESTS = (
    *(
        test(model, key)
        for model, key in PRIMARY_KEYS.items()
        for test in (Unique, NotNull)
    ),
    NotNull("stg_users", "email"),
    NotNull("stg_orders", "user_id"),
    NotNull("stg_inventory_items", "product_id"),
    Relationship("stg_orders", "user_id", "stg_users", "user_id"),
    Relationship("stg_products", "dc_id", "stg_distribution_centers", "dc_id"),
    Relationship("stg_inventory_items", "product_id", "stg_products", "product_id"),
    KNOWN_ITEM_STATUS,
    NO_NEGATIVE_REVENUE,
)


@dataclass(frozen=True)
class SuiteResult:
    """The outcome of a test suite run; ``results`` has one row per test."""

    models: Models
    results: DataFrame

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return self.results.filter(~col("passed")).isEmpty()

    def failing_rows(self, test: DataTest) -> DataFrame:
        """Return the failing rows for the given test."""
        return test.failures(self.models)


def run_tests(
    models: Models,
    tests: Sequence[DataTest] = DECLARED_TESTS,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> SuiteResult:
    """Count the failures of all tests in one query and persist the counts with ``store``."""
    count_exprs = [count_if(col("test_no") == index) for index in range(len(tests))]
    counts = _union_test_failures(models, tests).select(
        array(*count_exprs).alias("failures")
    )
    outcomes = arrays_zip(
        lit([test.model for test in tests]).alias("model_name"),
        lit([test.column for test in tests]).alias("column_name"),
        lit([test.name for test in tests]).alias("test_name"),
        "failures",
    )
    results = counts.select(inline(outcomes)).withColumn("passed", col("failures") == 0)
    return SuiteResult(models, store(results))


def _union_test_failures(models: Models, tests: Sequence[DataTest]) -> DataFrame:
    """Union the failures of all tests, identifying each by its test's index in ``test_no``."""
    failures = []
    row_conditions: dict[str, dict[int, Column]] = defaultdict(dict)
    for index, test in enumerate(tests):
        if isinstance(test, RowTest):
            row_conditions[test.model][index] = test.fails()
        else:
            failures.append(test.failures(models).select(lit(index).alias("test_no")))
    for model, conditions in row_conditions.items():
        failed_tests = array(
            *(when(condition, index) for index, condition in conditions.items())
        )
        failing_rows = models[model].filter(reduce(or_, conditions.values()))
        failures.append(failing_rows.select(explode(failed_tests).alias("test_no")))
    return reduce(DataFrame.union, failures)


def find_duplicate_keys(models: Models) -> DataFrame:
    """Return duplicate primary keys with their row counts."""
    return _list_failures(
        models,
        Unique,
        lambda test: [col(test.column).alias("key_value"), col("n_records")],
    )


def find_missing_values(models: Models) -> DataFrame:
    """Count nulls in required columns, grouped by model, column and primary key."""
    failures = _list_failures(models, NotNull, lambda test: [_row_key(test)])
    return failures.groupBy(*failures.columns).agg(count("*").alias("n_records"))


def find_orphaned_rows(models: Models) -> DataFrame:
    """Return rows that reference a nonexistent user, distribution center or product."""
    return _list_failures(
        models,
        Relationship,
        lambda test: [_row_key(test), col(test.column).alias("missing_value")],
    )


def _row_key(test: DataTest) -> Column:
    return col(PRIMARY_KEYS[test.model]).alias("row_key")


def _list_failures(
    models: Models,
    test_type: type[DataTest],
    detail_columns: Callable[[DataTest], list[Column]],
) -> DataFrame:
    """Return the model, column and details of each failure in declared tests of ``test_type``."""
    failure_dfs = [
        test.failures(models).select(
            lit(test.model).alias("model_name"),
            lit(test.column).alias("column_name"),
            *detail_columns(test),
        )
        for test in DECLARED_TESTS
        if isinstance(test, test_type)
    ]
    return reduce(DataFrame.union, failure_dfs)
