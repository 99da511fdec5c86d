"""Incremental sessionization of events that may arrive out of order.

State is a table with one row per session. New events are pre-aggregated per visitor and 30-minute
period. A period is too short to contain a session gap, so it can be merged with the stored sessions
as if it were one. Even for a crawler, the number of periods and sessions is bounded by the time
range, and no single task processes all of its events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.times import cut_time, to_whole_seconds
from storefront.models.sessions import SESSION_GAP_SECONDS, session_id
from storefront.models.staging import click_events
from storefront.operators.skew import skew_aware_join
from storefront.sources.schemas import LINE_KEY
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Table, Warehouse
from storefront.streaming.runner import run_stream

SESSION_WINDOWS = "session_windows"
LIVE_EVENTS = "live_session_events"
LIVE_SESSIONS = "live_sessions"

_VISITOR_KEY = "raw_session_id"


def _get_valid_events(raw_clickstream: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null visitor or timestamp and add a 30-minute ``period`` bucket."""
    events = click_events(raw_clickstream).dropna(subset=[_VISITOR_KEY, "event_ts"])
    period = cut_time("event_ts", SESSION_GAP_SECONDS).alias("period")
    return events.select(*columns, _VISITOR_KEY, "event_ts", "event_action", period)


def _assign_session_numbers(events: DataFrame, sessions: Table) -> DataFrame:
    """Assign a ``session_no`` to the new events' periods and their visitors' stored sessions.

    Period rows have a non-null ``period``; stored session rows have a non-null ``stored_no``.
    """
    spans = events.groupBy(_VISITOR_KEY, "period").agg(
        cut_time(F.min("event_ts")).alias("session_start"),
        cut_time(F.max("event_ts")).alias("session_end"),
        count("*").alias("event_count"),
        count_if(col("event_action") == "purchase").alias("purchases"),
        lit(None).cast("bigint").alias("stored_no"),
    )
    if sessions.exists:
        spans = materialize(spans)
        stored = sessions.read_near(spans).withColumnRenamed("session_no", "stored_no")
        affected = stored.join(spans, _VISITOR_KEY, "left_semi")
        spans = spans.unionByName(affected, allowMissingColumns=True)
    window = Window.partitionBy(_VISITOR_KEY).orderBy("session_start", "stored_no")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = to_whole_seconds("session_start") - to_whole_seconds(prev_max_end)
    return spans.withColumn("breaks", idle_seconds > SESSION_GAP_SECONDS).withColumn(
        "session_no", count_if("breaks").over(window) + 1
    )


def _replace_sessions(spans: DataFrame, sessions: Table, batch_id: int) -> None:
    """Merge spans into sessions and upsert them, replacing each visitor's stored sessions."""
    merged = spans.groupBy(_VISITOR_KEY, "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("purchases").alias("purchases"),
    )
    sessions.upsert(merged, [_VISITOR_KEY], progress=batch_id)


def track_session_windows(
    raw_clickstream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the start, end and event counts of every session, including open sessions."""

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        sessions = warehouse.table(SESSION_WINDOWS)
        if sessions.progress < batch_id:
            _replace_sessions(
                _assign_session_numbers(events, sessions), sessions, batch_id
            )

    events = _get_valid_events(raw_clickstream)
    return run_stream(events, warehouse.table(SESSION_WINDOWS), apply_batch, every)


def track_live_sessions(
    raw_clickstream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write each event with a session id, updating existing ids when a late event changes them.

    ``out_of_order`` flags events older than the visitor's latest event from a previous batch.
    """

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        events_table = warehouse.table(LIVE_EVENTS)
        sessions = warehouse.table(LIVE_SESSIONS)
        if sessions.progress >= batch_id:
            return
        events = materialize(events)
        spans = materialize(
            _with_latest_stored_ts(_assign_session_numbers(events, sessions))
        )
        # Commit the sessions last so that a retried batch sees their original state.
        if events_table.progress < batch_id:
            changes = _join_session_numbers(events, spans)
            if events_table.exists:
                changes = changes.unionByName(
                    _get_renumbered_events(events_table, spans)
                )
            events_table.upsert(
                changes.select("*", session_id()), LINE_KEY, progress=batch_id
            )
        _replace_sessions(spans, sessions, batch_id)

    events = _get_valid_events(raw_clickstream, *LINE_KEY, "event_id")
    return run_stream(events, warehouse.table(LIVE_EVENTS), apply_batch, every)


def _is_stored() -> Column:
    return col("stored_no").isNotNull()


def _with_latest_stored_ts(spans: DataFrame) -> DataFrame:
    """Add each visitor's latest event timestamp from previous batches."""
    stored_end = when(_is_stored(), col("session_end"))
    return spans.withColumn(
        "latest_stored", F.max(stored_end).over(Window.partitionBy(_VISITOR_KEY))
    )


def _join_session_numbers(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each new event to the session number of its period."""
    periods = spans.filter(~_is_stored()).select(
        _VISITOR_KEY, "period", "session_no", "latest_stored"
    )
    is_late = coalesce(col("event_ts") < col("latest_stored"), lit(False))
    return skew_aware_join(events, periods, [_VISITOR_KEY, "period"]).select(
        *LINE_KEY,
        "event_id",
        _VISITOR_KEY,
        "event_ts",
        is_late.alias("out_of_order"),
        "session_no"
    )


def _get_renumbered_events(events_table: Table, spans: DataFrame) -> DataFrame:
    """Return the stored events whose session was renumbered, with the new ``session_no``."""
    mapping = spans.filter("stored_no != session_no").select(
        _VISITOR_KEY, "stored_no", "session_no"
    )
    # Most batches renumber nothing and can skip scanning the events table.
    events = (
        events_table.read().limit(0)
        if mapping.isEmpty()
        else events_table.read_near(mapping)
    )
    events = events.drop("enhanced_session_id").withColumnRenamed(
        "session_no", "stored_no"
    )
    return skew_aware_join(events, mapping, [_VISITOR_KEY, "stored_no"]).drop(
        "stored_no"
    )
