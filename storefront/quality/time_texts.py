"""Checks for unparseable timestamps that staging would silently convert to null."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from storefront.functions.times import parse_time
from storefront.models.catalog import Models
from storefront.models.staging import click_events
from storefront.sources.schemas import RAW_CLICKSTREAM

_TABLES_WITH_TIMESTAMPS = (
    "raw_users",
    "raw_orders",
    "raw_order_items",
    "raw_inventory_items",
)


class UnreadableTimeError(ValueError):
    """Raised when a raw table contains a timestamp string that cannot be parsed."""


def find_invalid_timestamps(models: Models) -> DataFrame:
    """Return each raw column with unparseable timestamps, with their count and one example."""
    tables = {name: models[name] for name in _TABLES_WITH_TIMESTAMPS}
    payloads = click_events(models[RAW_CLICKSTREAM], extra_keys=["created_at"])
    tables[RAW_CLICKSTREAM] = payloads.select("created_at")
    unpivoted_dfs = (
        df.unpivot(
            lit(name).alias("table_name"),
            [column for column in df.columns if column.endswith("_at")],
            "column_name",
            "text",
        )
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .filter(col("text").isNotNull() & parse_time("text").isNull())
        .groupBy("table_name", "column_name")
        .agg(count("*").alias("n_records"), F.max("text").alias("example"))
    )


def validate_timestamps(models: Models) -> None:
    """Raise ``UnreadableTimeError`` if ``find_invalid_timestamps`` returns any rows."""
    # Safe to collect: there is at most one row per timestamp column.
    errors = [
        f"{row.table_name}.{row.column_name} has {row.n_records}, such as {row.example!r}"
        for row in find_invalid_timestamps(models).collect()
    ]
    if errors:
        raise UnreadableTimeError("Unreadable times: " + "; ".join(sorted(errors)))
