"""Partition layouts for incrementally updated tables.

Jobs read only the partitions affected by a change, and compaction rewrites only those partitions.
A layout is a function that takes a table's bucket count and returns its partition expression.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, xxhash64

from storefront.functions.times import day_of, month_of, parse_time

PartitionLayout = Callable[[int], Column]

_IDS_PER_RANGE = 2**20


def partition_by_hash(column: str) -> PartitionLayout:
    """Partition by a hash of the column."""
    return lambda num_buckets: pmod(xxhash64(column), num_buckets)


def partition_by_id_range(column: str) -> PartitionLayout:
    """Partition by ranges of an increasing ID.

    Even a large batch of recent IDs then touches only a few partitions.
    """
    return lambda num_buckets: pmod(
        call_function("div", column, lit(_IDS_PER_RANGE)), num_buckets
    )


PARTITION_LAYOUTS: dict[str, PartitionLayout] = {
    "raw_clickstream": lambda _: day_of("ingested_at"),
    "raw_order_items": lambda _: month_of(parse_time("created_at")),
    "click_load_history": partition_by_hash("file_name"),
    "sessionized_clicks": partition_by_hash("raw_session_id"),
    "fct_clickstream_sessions": lambda _: month_of("event_ts"),
    "journey_accounts": partition_by_id_range("account"),
    "customer_history": partition_by_id_range("user_id"),
    "session_windows": partition_by_hash("raw_session_id"),
    "live_sessions": partition_by_hash("raw_session_id"),
    "live_session_events": partition_by_hash("raw_session_id"),
    "distinct_events": partition_by_id_range("event_id"),
    "checkout_events": lambda _: month_of("event_ts"),
    "live_customer_value": partition_by_hash("user_id"),
    "live_customer_orders": partition_by_id_range("order_id"),
    "stock_lookup": partition_by_id_range("inventory_item_id"),
    "home_lookup": partition_by_hash("user_id"),
}
