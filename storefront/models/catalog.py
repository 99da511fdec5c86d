"""Registry of models and their dependencies, with lookup by name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from storefront.models import customers, logistics, sales, sessions, staging
from storefront.sources.raw import read_raw
from storefront.sources.warehouse import Warehouse

# A step is an unpublished intermediate result shared by several models or reports.
TABLE, VIEW, STEP = "table", "view", "step"


@dataclass(frozen=True)
class Model:
    """A model's build function, upstream models or raw tables, and materialization."""

    build: Callable[..., DataFrame]
    inputs: list[str]
    materialization: str
    # Stored tables are unordered, so daily fact tables specify a date column to sort by on read.
    day_column: str | None = None


# Topologically sorted: each model is listed after its dependencies.
MODELS = {
    "stg_users": Model(staging.stg_users, ["raw_users"], VIEW),
    "stg_orders": Model(staging.stg_orders, ["raw_orders"], VIEW),
    "stg_order_items": Model(staging.stg_order_items, ["raw_order_items"], VIEW),
    "stg_products": Model(staging.stg_products, ["raw_products"], VIEW),
    "stg_inventory_items": Model(
        staging.stg_inventory_items, ["raw_inventory_items"], VIEW
    ),
    "stg_distribution_centers": Model(
        staging.stg_distribution_centers, ["raw_distribution_centers"], VIEW
    ),
    "batch_events": Model(staging.batch_events, ["raw_events"], STEP),
    "click_events": Model(staging.click_events, ["raw_clickstream"], STEP),
    "click_payloads": Model(staging.click_payloads, ["raw_clickstream"], STEP),
    "non_event_lines": Model(staging.non_event_lines, ["raw_clickstream"], STEP),
    "stg_clickstream": Model(staging.stg_clickstream, ["click_events"], VIEW),
    "sessionized_clicks": Model(sessions.sessionize, ["click_events"], STEP),
    "int_sessionized_events": Model(
        sessions.int_sessionized_events, ["sessionized_clicks"], VIEW
    ),
    "int_customer_orders": Model(
        customers.int_customer_orders, ["stg_users", "stg_order_items"], TABLE
    ),
    "shipments": Model(
        logistics.shipments,
        [
            "stg_order_items",
            "stg_inventory_items",
            "stg_users",
            "stg_distribution_centers",
        ],
        STEP,
    ),
    "int_order_logistics_joined": Model(
        logistics.int_order_logistics_joined, ["shipments"], VIEW
    ),
    "dim_customers": Model(customers.dim_customers, ["stg_users"], TABLE),
    "dim_products": Model(
        logistics.dim_products, ["stg_products", "stg_distribution_centers"], TABLE
    ),
    "fct_clickstream_sessions": Model(
        sessions.fct_clickstream_sessions,
        ["int_sessionized_events", "stg_users"],
        TABLE,
    ),
    "fct_daily_sales": Model(
        sales.fct_daily_sales, ["stg_orders"], TABLE, "sales_date"
    ),
    "fct_revenue_performance": Model(
        sales.fct_revenue_performance, ["stg_order_items"], TABLE, "report_date"
    ),
    "fct_logistics_optimization": Model(
        logistics.fct_logistics_optimization, ["int_order_logistics_joined"], TABLE
    ),
}

PUBLISHED_MODELS = tuple(
    name for name, model in MODELS.items() if model.materialization != STEP
)
TABLE_MODELS = tuple(
    name for name, model in MODELS.items() if model.materialization == TABLE
)


class Models:
    """Lazily built model DataFrames for a set of raw tables, e.g. ``models["fct_daily_sales"]``."""

    def __init__(self, read_raw_table: Callable[[str], DataFrame]):
        self._read_raw_table = read_raw_table
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create an instance that reads its raw tables from ``data_dir``."""
        return cls(partial(read_raw, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a model or raw table by name."""
        if name not in self._frames:
            self._frames[name] = (
                self.build(name) if name in MODELS else self._read_raw_table(name)
            )
        return self._frames[name]

    def inputs_of(self, name: str) -> list[DataFrame]:
        """Return a model's input DataFrames; each is built once and reused."""
        return [self[source] for source in MODELS[name].inputs]

    def build(self, name: str) -> DataFrame:
        """Build a model from its inputs, even if a materialized version is in use."""
        return MODELS[name].build(*self.inputs_of(name))

    def use_stored(self, name: str, table_df: DataFrame) -> DataFrame:
        """Use a model's materialized table for later lookups, sorting daily facts newest first."""
        date_col = MODELS[name].day_column
        self._frames[name] = (
            table_df.orderBy(desc_nulls_first(date_col)) if date_col else table_df
        )
        return self._frames[name]

    def store(self, name: str, warehouse: Warehouse) -> DataFrame:
        """Rebuild a model, overwrite its table and return the materialized result."""
        return self.use_stored(name, warehouse.store(name, self.build(name)))
