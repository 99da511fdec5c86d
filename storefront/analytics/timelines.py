"""Shared helpers for reports that depend on event order within a session.

Order-dependent columns are computed on the visitor timelines, so they reuse the sessionization
sort and work for sessions of any length. The rest of each report is plain aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from storefront.models.sessions import SESSION_ORDER, visitor_timelines
from storefront.operators.ordered import OrderedGroups

# The columns that identify a session.
SESSION_KEYS = ("raw_session_id", "session_no")


def build_visitor_timelines(events: DataFrame, *columns: Column | str) -> OrderedGroups:
    """Build visitor timelines with the given columns, dropping events with no raw session ID."""
    identified_events = events.filter(col("raw_session_id").isNotNull())
    return visitor_timelines(
        identified_events.select("raw_session_id", *SESSION_ORDER, *columns)
    )


def is_action(action: str) -> Column:
    """Return whether ``event_action`` equals ``action``, using a null-safe comparison."""
    return col("event_action").eqNullSafe(action)


def with_last_in_session(
    timelines: OrderedGroups, name: str, value: Column
) -> DataFrame:
    """Add column ``name`` with the last non-null value from earlier events in the same session."""
    tagged_value = when(value.isNotNull(), struct("session_no", value.alias("value")))
    last_known = col(name)
    session_value = when(
        last_known["session_no"] == col("session_no"), last_known["value"]
    )
    return (
        timelines.last_known(**{name: tagged_value})
        .rows()
        .withColumn(name, session_value)
    )
