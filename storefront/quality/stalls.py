"""Stall detection for clickstream ingestion."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lead, lit, sequence

from storefront.functions.times import timestamp_ntz_literal, cut_time
from storefront.models.staging import click_events
from storefront.sources.scratch import materialize

STALL_THRESHOLD = timedelta(hours=1)


def detect_feed_stalls(
    raw_clickstream: DataFrame,
    now: datetime | None = None,
    threshold: timedelta = STALL_THRESHOLD,
) -> DataFrame:
    """Return ingestion gaps longer than ``threshold`` as of ``now`` (default: current time).

    ``resumed_at`` is null for an ongoing stall. ``events_meanwhile`` counts the events that
    occurred during the gap and had been ingested by ``now``.
    """
    if threshold < timedelta(seconds=1):
        raise ValueError("The threshold is one second at least")
    as_of = timestamp_ntz_literal(now)
    bucket_seconds = int(threshold.total_seconds())
    ingested = raw_clickstream.filter(col("ingested_at") <= as_of)
    start = col("last_load_at")
    end = coalesce("resumed_at", as_of)

    # A stall cannot fit inside a threshold-sized time bucket, so only gaps between buckets matter.
    # The date range bounds the number of buckets, which keeps the unpartitioned window small.
    load_buckets = ingested.groupBy(cut_time("ingested_at", bucket_seconds)).agg(
        F.min("ingested_at").alias("first_load_at"),
        F.max("ingested_at").alias("last_load_at"),
    )
    resumed_at = lead("first_load_at").over(Window.orderBy(start)).alias("resumed_at")
    stalls = load_buckets.select(start, resumed_at).filter(end - start > threshold)
    gap_seconds = (end - start).cast("long")
    offsets = explode(
        sequence(lit(0), gap_seconds + bucket_seconds, lit(bucket_seconds))
    ).alias("step")
    bucket = cut_time(
        start + col("step").cast("interval second"), bucket_seconds
    ).alias("period")
    stall_buckets = materialize(
        stalls.select("*", offsets).select(*stalls.columns, bucket)
    )

    event_ts = col("event_ts")
    events = click_events(ingested).select(
        event_ts, cut_time(event_ts, bucket_seconds).alias("period")
    )
    stall_events = events.join(stall_buckets, "period").filter(
        (start < event_ts) & (event_ts < end)
    )
    return (
        stall_events.unionByName(stall_buckets, allowMissingColumns=True)
        .groupBy(stalls.columns)
        .agg(
            gap_seconds.alias("silent_seconds"),
            count(event_ts).alias("events_meanwhile"),
        )
    )


def is_stalled(stalls: DataFrame) -> bool:
    """Return whether the output of ``detect_feed_stalls`` contains an ongoing stall."""
    return not stalls.filter("resumed_at IS NULL").isEmpty()
