"""Staging models that standardize column names and parse timestamps.

Staging preserves all source rows and values, including nulls and duplicates. Data quality tests
are responsible for detecting those issues.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    inline_outer,
    lit,
    to_json,
)

from storefront.functions import payloads
from storefront.functions.times import parse_time
from storefront.sources.schemas import LINE_KEY

# Placeholder for events with no user id.
ANONYMOUS = "anonymous"

# Top-level click payload keys that are extracted as event columns.
ID_KEYS = ("id", "user_id")
TEXT_KEYS = ("session_id", "created_at", "event_type", "uri", "browser")


def _parse_timestamps(*names: str) -> list[Column]:
    return [parse_time(name).alias(name) for name in names]


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Stage user accounts with their location and sign-up timestamp."""
    return raw_users.select(
        col("id").alias("user_id"),
        "first_name",
        "last_name",
        "email",
        "age",
        "gender",
        "state",
        "street_address",
        "postal_code",
        "city",
        "country",
        col("latitude").alias("user_lat"),
        col("longitude").alias("user_lng"),
        "traffic_source",
        *_parse_timestamps("created_at"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Stage order headers with their lifecycle timestamps."""
    return raw_orders.select(
        "order_id",
        "user_id",
        col("status").alias("order_status"),
        col("gender").alias("customer_gender"),
        parse_time("created_at").alias("created_at_ts"),
        *_parse_timestamps("returned_at", "shipped_at", "delivered_at"),
        col("num_of_item").alias("item_count"),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Stage order items with their lifecycle timestamps and sale price."""
    return raw_order_items.select(
        col("id").alias("order_item_id"),
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        col("status").alias("item_status"),
        parse_time("created_at").alias("created_at_ts"),
        *_parse_timestamps("shipped_at", "delivered_at", "returned_at"),
        "sale_price",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Stage the product catalog."""
    return raw_products.select(
        col("id").alias("product_id"),
        col("cost").alias("product_cost"),
        col("category").alias("product_category"),
        col("name").alias("product_name"),
        col("brand").alias("product_brand"),
        "retail_price",
        "department",
        "sku",
        col("distribution_center_id").alias("dc_id"),
    )


def stg_inventory_items(raw_inventory_items: DataFrame) -> DataFrame:
    """Stage inventory items with their receipt and sale timestamps."""
    return raw_inventory_items.select(
        col("id").alias("inventory_item_id"),
        "product_id",
        col("product_distribution_center_id").alias("dc_id"),
        "cost",
        "product_category",
        "product_name",
        "product_brand",
        "product_retail_price",
        "product_department",
        "product_sku",
        *_parse_timestamps("created_at", "sold_at"),
    )


def stg_distribution_centers(raw_distribution_centers: DataFrame) -> DataFrame:
    """Stage distribution centers with their coordinates."""
    return raw_distribution_centers.select(
        col("id").alias("dc_id"),
        col("name").alias("dc_name"),
        col("latitude").alias("dc_lat"),
        col("longitude").alias("dc_lng"),
    )


def click_events(
    raw_clickstream: DataFrame,
    extra_keys: Sequence[str] = (),
    keep_other_lines: bool = False,
) -> DataFrame:
    """Parse each line that is a JSON object into a typed event, keeping its source line key.

    ``extra_keys`` extracts additional payload keys as string columns. ``keep_other_lines`` retains
    invalid lines too, and adds the raw ``event_data`` and an ``is_event`` flag.
    """
    text_keys = list(dict.fromkeys([*TEXT_KEYS, *extra_keys]))
    parsed = raw_clickstream.withColumn(
        "parsed", payloads.parse_line("event_data", ID_KEYS, text_keys)
    )
    fields = payloads.get_parsed_object("parsed")
    # Drop invalid lines with a generator; a filter would be pushed down and parse each line twice.
    inline_fn = inline_outer if keep_other_lines else inline
    flattened = parsed.select("*", inline_fn(fields))
    extract_text = partial(payloads.json_text, line="event_data")
    return flattened.withColumns({key: to_json(key) for key in ID_KEYS}).select(
        payloads.parse_id_as_long("id").alias("event_id"),
        coalesce(payloads.parse_id_as_string("user_id"), lit(ANONYMOUS)).alias(
            "user_id"
        ),
        extract_text("session_id").alias("raw_session_id"),
        parse_time(extract_text("created_at")).alias("event_ts"),
        extract_text("event_type").alias("event_action"),
        extract_text("uri").alias("page_url"),
        extract_text("browser").alias("browser"),
        *(extract_text(key).alias(key) for key in extra_keys),
        *LINE_KEY,
        "ingested_at",
        *(
            ["event_data", fields.isNotNull().alias("is_event")]
            if keep_other_lines
            else []
        ),
    )


def stg_clickstream(events: DataFrame) -> DataFrame:
    """Stage click events with typed columns; see ``non_event_lines`` for rejected rows."""
    return events.drop("metadata_file_row_number")


def click_payloads(raw_clickstream: DataFrame) -> DataFrame:
    """Return each event's full ``payload`` as a map of variants, including keys staging omits."""
    parsed = raw_clickstream.withColumn(
        "parsed", payloads.parse_line_as_map("event_data")
    )
    payload = explode(payloads.get_parsed_object("parsed")).alias("payload")
    return parsed.select(payload, *LINE_KEY, "ingested_at")


def flag_valid_events(lines: DataFrame) -> DataFrame:
    """Add an ``is_event`` flag that is true when ``event_data`` is exactly one JSON object."""
    parsed = lines.withColumn("parsed", payloads.parse_line("event_data", ID_KEYS))
    is_event = payloads.get_parsed_object("parsed").isNotNull()
    return parsed.select(*lines.columns, is_event.alias("is_event"))


def non_event_lines(raw_clickstream: DataFrame) -> DataFrame:
    """Return the raw rows that staging rejects because they are not JSON objects."""
    return flag_valid_events(raw_clickstream).filter(~col("is_event")).drop("is_event")


def batch_events(raw_events: DataFrame) -> DataFrame:
    """Stage the batch export of page views using the clickstream column names."""
    return raw_events.select(
        col("id").alias("event_id"),
        "user_id",
        col("session_id").alias("raw_session_id"),
        parse_time("created_at").alias("event_ts"),
        col("event_type").alias("event_action"),
        col("uri").alias("page_url"),
        "browser",
        "traffic_source",
    )


def is_signed_in() -> Column:
    """Return whether a click event has a non-empty, non-anonymous user id."""
    return ~col("user_id").isin(ANONYMOUS, "")
