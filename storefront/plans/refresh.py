"""Rebuild the models from the raw tables, or end to end from pending source files."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from storefront.models.catalog import MODELS, PUBLISHED_MODELS, TABLE_MODELS, Models
from storefront.plans.click_load import load_click_files, load_click_folder
from storefront.plans.landing import load_records
from storefront.plans.parallel import run_concurrently
from storefront.quality.data_tests import SuiteResult, run_tests
from storefront.quality.time_texts import validate_timestamps
from storefront.sources.csv_files import read_export_records
from storefront.sources.warehouse import Warehouse

TEST_RESULTS = "data_test_results"


def write_tables(
    models: Models, warehouse: Warehouse, names: Iterable[str] = TABLE_MODELS
) -> None:
    """Overwrite the named models' tables concurrently, since none depends on another."""
    names = list(names)
    # Build shared inputs first so that concurrent writers do not build them twice.
    for name in names:
        models.inputs_of(name)
    run_concurrently(
        warehouse.spark, [partial(models.store, name, warehouse) for name in names]
    )


def register_models(models: Models, names: Iterable[str] = PUBLISHED_MODELS) -> None:
    """Register the named models as temp views for ``spark.table`` and ``spark.sql``."""
    for name in names:
        models[name].createOrReplaceTempView(name)


def full_refresh(models: Models, warehouse: Warehouse, strict: bool = False) -> None:
    """Write all table models, then register the table and view models as temp views.

    With ``strict``, an unparseable timestamp fails the run before anything is written.
    """
    if strict:
        validate_timestamps(models)
    write_tables(models, warehouse)
    register_models(models)


def open_models(warehouse: Warehouse, data_dir: str | None = None) -> Models:
    """Load previously refreshed models, using the raw tables in ``data_dir`` or the warehouse."""
    models = Models.from_folder(warehouse.spark, data_dir or warehouse.location)
    for name in TABLE_MODELS:
        if (table := warehouse.table(name)).exists:
            models.use_stored(name, table.read())
    return models


def describe_models(models: Models) -> DataFrame:
    """Return the materialization, row count and column names of each published model."""
    descriptions = (
        models[name].select(
            lit(name).alias("model_name"),
            lit(MODELS[name].materialization).alias("materialization"),
            count("*").alias("row_count"),
            lit(",".join(models[name].columns)).alias("column_names"),
        )
        for name in PUBLISHED_MODELS
    )
    return reduce(DataFrame.union, descriptions)


@dataclass(frozen=True)
class Mart:
    """A group of table models that can be rebuilt independently from a subset of CSV datasets."""

    datasets: tuple[str, ...]
    tables: tuple[str, ...]

    def refresh(self, records: DataFrame, warehouse: Warehouse) -> Models:
        """Load the mart's datasets into landing tables and overwrite its model tables."""
        load_records(records, warehouse, self.datasets)
        models = Models(warehouse.read)
        write_tables(models, warehouse, self.tables)
        return models

    def refresh_from_folder(self, csv_folder: str, warehouse: Warehouse) -> Models:
        """Run ``refresh`` on the files under ``<csv_folder>/raw/``."""
        records = read_export_records(warehouse.spark, csv_folder, self.datasets)
        return self.refresh(records, warehouse)


CUSTOMER_MART = Mart(
    datasets=("users", "orders", "order_items"),
    tables=(
        "int_customer_orders",
        "dim_customers",
        "fct_daily_sales",
        "fct_revenue_performance",
    ),
)
LOGISTICS_MART = Mart(
    datasets=(
        "order_items",
        "inventory_items",
        "users",
        "products",
        "distribution_centers",
    ),
    tables=("fct_logistics_optimization", "dim_products"),
)


@dataclass(frozen=True)
class PlatformRun:
    """The models built by a pipeline run and their data test results."""

    models: Models
    tests: SuiteResult

    def report(self) -> DataFrame:
        """Return the materialization, row count and failed test count of each model."""
        failure_counts = self.tests.results.groupBy("model_name").agg(
            count_if(~col("passed")).alias("failed_tests")
        )
        model_summary = describe_models(self.models).drop("column_names")
        return model_summary.join(failure_counts, "model_name", "left").fillna(0)


def run_platform(
    records: DataFrame, click_files: DataFrame, warehouse: Warehouse
) -> PlatformRun:
    """Load pending files, then rebuild and test every model. Test failures do not abort the run."""
    return _run_pipeline(
        records, partial(load_click_files, click_files, warehouse), warehouse
    )


def run_platform_on_folders(
    csv_folder: str, click_folder: str, warehouse: Warehouse
) -> PlatformRun:
    """Run the ``run_platform`` pipeline on folders of CSV exports and JSON click files."""
    records = read_export_records(warehouse.spark, csv_folder)
    return _run_pipeline(
        records, partial(load_click_folder, click_folder, warehouse), warehouse
    )


def _run_pipeline(
    records: DataFrame, load_clicks: Callable, warehouse: Warehouse
) -> PlatformRun:
    run_concurrently(
        warehouse.spark, [partial(load_records, records, warehouse), load_clicks]
    )
    models = Models(warehouse.read)
    full_refresh(models, warehouse)
    return PlatformRun(
        models, run_tests(models, store=partial(warehouse.store, TEST_RESULTS))
    )
