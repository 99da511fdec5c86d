"""Clickstream sessionization and the customer journey table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from storefront.functions.text import full_name, id_from_text
from storefront.functions.times import to_whole_seconds
from storefront.operators.ordered import OrderedGroups
from storefront.operators.skew import null_skew_left_join
from storefront.sources.schemas import LINE_KEY

# Inactivity timeout: a longer gap between a visitor's events starts a new session.
SESSION_GAP_SECONDS = 1800

# Null timestamps sort last; the source line key is the final tiebreaker.
SESSION_ORDER = ("event_ts", "event_id", *LINE_KEY)

SESSION_COLUMNS = ("prev_event_ts", "is_new_session_flag", "enhanced_session_id")


def session_id() -> Column:
    """Build ``enhanced_session_id`` from the visitor's raw session id and the session number."""
    composite_id = concat("raw_session_id", lit("-"), col("session_no").cast("string"))
    return composite_id.alias("enhanced_session_id")


def visitor_timelines(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> OrderedGroups:
    """Order each visitor's events and add 1-based ``event_no`` and ``session_no`` columns.

    Gaps are measured between timestamps truncated to seconds. An event with no previous timestamp
    starts a session, so a visitor's first null-timestamp event joins their last session and each
    subsequent one gets its own session.
    """
    idle_seconds = to_whole_seconds("event_ts") - to_whole_seconds("prev_event_ts")
    is_new_session = col("prev_event_ts").isNull() | (idle_seconds > gap_seconds)
    return (
        OrderedGroups.of(events, ["raw_session_id"], SESSION_ORDER, row_key=LINE_KEY)
        .previous(prev_event_ts=col("event_ts"))
        .derive(is_new_session_flag=when(is_new_session, 1).otherwise(0))
        .running_sum(session_no=col("is_new_session_flag"), event_no=lit(1))
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add the previous event's timestamp, a new-session flag and the session id to click events."""
    timelines = visitor_timelines(events, gap_seconds).rows()
    return timelines.select(
        *events.columns, "prev_event_ts", "is_new_session_flag", session_id()
    )


def int_sessionized_events(sessionized: DataFrame) -> DataFrame:
    """Return click events sessionized with a 30-minute timeout, without the source row number."""
    return sessionized.drop("metadata_file_row_number")


def fct_clickstream_sessions(sessionized: DataFrame, users: DataFrame) -> DataFrame:
    """Build the customer journey table: sessionized events with customer name and email.

    Anonymous and unmatched visitors get null customer columns; duplicate user ids fan out events.
    The many events with a null join key are distributed by visitor to avoid skew, while AQE
    handles hot keys such as reseller accounts.
    """
    event_columns = [
        "event_id",
        "enhanced_session_id",
        "event_ts",
        "event_action",
        "page_url",
        "browser",
    ]
    join_key = id_from_text("user_id").alias("account")
    events = sessionized.select(*event_columns, "raw_session_id", join_key)
    customers = users.select(
        col("user_id").alias("account"),
        "user_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "email",
    )
    enriched = null_skew_left_join(
        events, customers, "account", spread_by="raw_session_id"
    )
    return enriched.drop("account", "raw_session_id")
