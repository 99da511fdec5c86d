"""Streaming clickstream jobs: event deduplication, hourly traffic and cart conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.times import cut_time
from storefront.models.staging import click_events, is_signed_in
from storefront.operators.ordered import OrderedGroups
from storefront.operators.ranking import first_per_key
from storefront.operators.skew import skew_aware_join
from storefront.sources.schemas import LINE_KEY
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse
from storefront.streaming.runner import run_stream

DISTINCT_EVENTS = "distinct_events"
HOURLY_TRAFFIC = "hourly_traffic"
CHECKOUT_EVENTS = "checkout_events"

WATERMARK_DELAY = timedelta(hours=1)
PURCHASE_WINDOW = timedelta(minutes=30)


def deduplicate_events(
    raw_clickstream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by event id, keeping the earliest ingested record and all events without an id.

    ``dropDuplicates`` would keep the first record read, which may not be the earliest ingested. The
    target table is the only state: each batch is ranked against existing rows with the same ids.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(DISTINCT_EVENTS)
        if table.progress >= batch_id:
            return
        if table.exists:
            batch_df = materialize(batch_df)
            ids = batch_df.select("event_id").dropna()
            batch_df = batch_df.unionByName(
                table.read_near(ids).join(ids, "event_id", "left_semi")
            )
        order = [col(name) for name in ("ingested_at", *LINE_KEY)]
        table.upsert(
            first_per_key(batch_df, ["identity"], order),
            ["identity"],
            progress=batch_id,
        )

    # Events without an id fall back to their line key; the colon prevents collisions with real ids.
    line_key = concat_ws(":", *LINE_KEY)
    dedup_key = coalesce(col("event_id").cast("string"), line_key).alias("identity")
    event_cols = ("event_id", "user_id", "raw_session_id", "event_ts", "event_action")
    events = click_events(raw_clickstream).select(
        *LINE_KEY, *event_cols, "ingested_at", dedup_key
    )
    return run_stream(events, warehouse.table(DISTINCT_EVENTS), apply_batch, every)


def track_hourly_traffic(
    raw_clickstream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain total, signed-in and late event counts per hour and action."""
    hourly_counts = (
        click_events(raw_clickstream)
        .groupBy(cut_time("event_ts", 3600).alias("hour_start"), "event_action")
        .agg(
            count("event_ts").alias("event_count"),
            count_if(is_signed_in()).alias("signed_in_events"),
            count_if(col("ingested_at") - col("event_ts") > WATERMARK_DELAY).alias(
                "late_events"
            ),
        )
        .filter("event_count > 0")
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(HOURLY_TRAFFIC).upsert(batch_df, ["hour_start", "event_action"])

    return run_stream(
        hourly_counts, warehouse.table(HOURLY_TRAFFIC), apply_batch, every
    )


def match_carts(
    raw_clickstream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store carts and purchases, matching each cart to the next purchase in ``PURCHASE_WINDOW``.

    A stream-stream join would need unbounded state and pair each cart with every purchase. Instead,
    each batch is combined only with its visitors' stored events from nearby time buckets, and each
    cart is matched to the next purchase, if any. Use ``read_cart_outcomes`` to read the result.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.table(CHECKOUT_EVENTS)
        if table.progress >= batch_id:
            return
        events = batch_df.withColumn("is_new", lit(True))
        if table.exists:
            events = materialize(events)
            events = events.unionByName(
                _get_adjacent_events(table.read(), events), allowMissingColumns=True
            )
        upserts = _get_checkout_upserts(events).select(batch_df.columns)
        # Including event_ts in the key lets filters on it push down to earlier upsert files too.
        table.upsert(upserts, [*LINE_KEY, "event_ts"], progress=batch_id)

    events = (
        click_events(raw_clickstream)
        .filter(col("event_action").isin("cart", "purchase"))
        .dropna(subset=["raw_session_id", "event_ts"])
        .select(*LINE_KEY, "raw_session_id", "user_id", "event_ts", "event_action")
        .withColumn("purchase_ts", lit(None).cast("timestamp_ntz"))
    )
    return run_stream(events, warehouse.table(CHECKOUT_EVENTS), apply_batch, every)


def read_cart_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every cart event with its purchase timestamp, which is null if unmatched."""
    carts = warehouse.read(CHECKOUT_EVENTS).filter(col("event_action") == "cart")
    return carts.drop("event_action").withColumnRenamed("event_ts", "cart_ts")


def _get_adjacent_events(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return stored events in or adjacent to the time bucket of the same visitor's new events."""
    period = cut_time("event_ts", PURCHASE_WINDOW.seconds)
    step = lit(PURCHASE_WINDOW)
    candidate_periods = explode(array(period - step, period, period + step))
    lookup_keys = batch_df.select("raw_session_id", candidate_periods.alias("period"))
    # A literal lower bound lets the scan skip files that are older than the whole batch.
    min_period = lookup_keys.select(F.min("period").cast("string")).first()[0]
    recent = stored_df.filter(col("event_ts") >= lit(min_period).cast("timestamp_ntz"))
    bucketed = recent.withColumn("period", period)
    return skew_aware_join(
        bucketed, lookup_keys, lookup_keys.columns, "left_semi"
    ).drop("period")


def _get_checkout_upserts(events: DataFrame) -> DataFrame:
    """Return the new events and any stored carts whose ``purchase_ts`` has changed."""
    is_cart = col("event_action") == "cart"
    ts = col("event_ts")
    next_ts = col("upcoming")
    matched_ts = when(is_cart & (next_ts - ts <= PURCHASE_WINDOW), next_ts)
    # 'cart' sorts before 'purchase', so a purchase with the same timestamp as the cart matches.
    return (
        OrderedGroups.of(
            events, ["raw_session_id"], ["event_ts", "event_action", *LINE_KEY]
        )
        .next_known(upcoming=when(~is_cart, ts))
        .rows()
        .filter(col("is_new") | ~matched_ts.eqNullSafe(col("purchase_ts")))
        .withColumn("purchase_ts", matched_ts)
    )
