"""Erase the names, contact data and IP addresses of long-inactive customers.

The user, event and raw click tables are rewritten with the PII set to null; no rows are deleted.
Activity data is preserved, so a rerun selects the same customers, even after an interruption. The
PII remains in older table versions until they expire, and in models until they are refreshed.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from storefront.functions.json_members import with_null_member
from storefront.functions.text import id_from_float, id_from_text
from storefront.functions.times import day_of, parse_time
from storefront.models.staging import click_events
from storefront.plans.parallel import run_concurrently
from storefront.sources.schemas import RAW_CLICKSTREAM
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse

PERSONAL_COLUMNS = ("first_name", "last_name", "email", "street_address")
IP_ADDRESS = "ip_address"

ACTIVITY_TABLES = ("raw_users", "raw_orders", "raw_events", RAW_CLICKSTREAM)


def erase_inactive_customers(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    """Erase PII for customers whose last dated sign-up, order, event or click predates the cutoff.

    Returns each stored user with their last activity timestamp, an ``erased`` flag, and counts of
    their erased events and clicks.
    """
    tables = {name: warehouse.table(name) for name in ACTIVITY_TABLES}
    users, orders, events, raw_clicks = (table.read() for table in tables.values())
    clicks = click_events(raw_clicks, keep_other_lines=True)
    created_ts = parse_time("created_at")
    activity_by_table = {
        "raw_users": _with_activity_columns(users, col("id"), created_ts),
        "raw_orders": _with_activity_columns(orders, col("user_id"), created_ts),
        "raw_events": _with_activity_columns(
            events, id_from_float("user_id"), created_ts
        ),
        RAW_CLICKSTREAM: _with_activity_columns(
            clicks, id_from_text("user_id"), col("event_ts")
        ),
    }
    customers = materialize(_summarize_activity(activity_by_table, cutoff_date))

    is_erased = col("erased").eqNullSafe(True)
    payload = col("event_data")
    replacements = {
        "raw_users": {
            column: when(~is_erased, col(column)) for column in PERSONAL_COLUMNS
        },
        "raw_events": {IP_ADDRESS: when(~is_erased, col(IP_ADDRESS))},
        RAW_CLICKSTREAM: {
            "event_data": coalesce(
                with_null_member(when(is_erased, payload), IP_ADDRESS), payload
            )
        },
    }

    def rewrite_table(name: str) -> None:
        table = tables[name]
        original = tables[name].read()
        flagged = activity_by_table[name].join(
            customers.filter("erased"), "customer", "left"
        )
        redacted = flagged.withColumns(replacements[name]).select(original.columns)
        table.overwrite(
            redacted, progress=table.progress, expected_rows=original.count()
        )

    run_concurrently(
        warehouse.spark, [partial(rewrite_table, name) for name in replacements]
    )
    stored = warehouse.read("raw_users").select(
        col("id").alias("user_id"), *PERSONAL_COLUMNS
    )
    report = stored.join(
        customers.withColumnRenamed("customer", "user_id"), "user_id", "left"
    )
    return report.fillna({"erased": False, "events_erased": 0, "clicks_erased": 0})


def _with_activity_columns(
    df: DataFrame, customer_id: Column, activity_ts: Column
) -> DataFrame:
    return df.withColumns({"customer": customer_id, "active_at": activity_ts})


def _summarize_activity(
    activity_by_table: dict[str, DataFrame], cutoff_date: date
) -> DataFrame:
    """Return each customer's last activity, erasure flag and event and click counts to erase."""
    activity_dfs = (
        df.select("customer", "active_at", lit(name).alias("table"))
        for name, df in activity_by_table.items()
    )
    is_inactive = coalesce(day_of(F.max("active_at")) < cutoff_date, lit(False))

    def count_rows(table_name: str) -> Column:
        return count_if(col("table") == table_name)

    by_customer = reduce(DataFrame.union, activity_dfs).groupBy("customer")
    return by_customer.agg(
        F.max("active_at").alias("last_active_ts"),
        (is_inactive & (count_rows("raw_users") > 0)).alias("erased"),
        when(is_inactive, count_rows("raw_events")).alias("events_erased"),
        when(is_inactive, count_rows(RAW_CLICKSTREAM)).alias("clicks_erased"),
    )
