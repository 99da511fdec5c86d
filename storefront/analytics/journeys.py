"""Session summaries, conversion funnel and cart abandonment.

All reports take click events and exclude those without a raw session id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from storefront.analytics.timelines import (
    SESSION_KEYS,
    build_visitor_timelines,
    is_action,
    with_last_in_session,
)
from storefront.functions.text import id_from_text
from storefront.functions.times import day_of, to_whole_seconds
from storefront.models.sessions import session_id
from storefront.models.staging import ANONYMOUS, is_signed_in
from storefront.operators.skew import skew_aware_join
from storefront.sources.scratch import materialize


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's duration, entry and exit page, last signed-in user and purchase flag."""
    start_ts = F.min("event_ts")
    end_ts = F.max("event_ts")
    return (
        build_visitor_timelines(events, "event_action", "page_url", "user_id")
        .rows()
        .groupBy(*SESSION_KEYS)
        .agg(
            session_id(),
            start_ts.alias("session_start"),
            end_ts.alias("session_end"),
            (to_whole_seconds(end_ts) - to_whole_seconds(start_ts)).alias(
                "duration_seconds"
            ),
            count("*").alias("event_count"),
            min_by("page_url", "event_no").alias("entry_page"),
            max_by("page_url", "event_no").alias("exit_page"),
            _last_signed_in_user(),
            bool_or(is_action("purchase")).alias("purchased"),
        )
        .drop(*SESSION_KEYS)
    )


def build_session_funnel(events: DataFrame) -> DataFrame:
    """Count daily sessions at each funnel step: product view, cart and purchase.

    Steps must occur in that order but need not be consecutive. Sessions are counted on their
    start date.
    """
    timelines = build_visitor_timelines(events, "event_action")
    session_events = with_last_in_session(
        timelines, "after_view", when(is_action("product"), True)
    )
    event_no = col("event_no")
    sessions = session_events.groupBy(*SESSION_KEYS).agg(
        day_of(F.min("event_ts")).alias("session_date"),
        bool_or(is_action("product")).alias("viewed"),
        F.min(when(is_action("cart") & col("after_view"), event_no)).alias(
            "first_cart"
        ),
        F.max(when(is_action("purchase"), event_no)).alias("last_purchase"),
    )
    daily_funnel = sessions.groupBy("session_date").agg(
        count("*").alias("sessions"),
        count_if("viewed").alias("viewed"),
        count("first_cart").alias("carted"),
        count_if(col("first_cart") < col("last_purchase")).alias("purchased"),
    )
    return daily_funnel.withColumn(
        "conversion_rate", col("purchased") / col("sessions")
    )


def find_abandoned_carts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return sessions with no purchase after their last cart event, for sending reminders.

    Each row includes the last product page viewed before that event and, if a known user was
    signed in, one of their email addresses.
    """
    product_view = when(is_action("product"), struct("page_url"))
    timelines = build_visitor_timelines(events, "event_action", "page_url", "user_id")
    session_events = with_last_in_session(timelines, "view", product_view)
    sessions = session_events.groupBy(*SESSION_KEYS).agg(
        _last_value_where("event_ts", is_action("cart")).alias("cart_ts"),
        _last_value_where("view.page_url", is_action("cart")).alias("product_page"),
        _last_value_where(
            "event_action", is_action("cart") | is_action("purchase")
        ).alias("outcome"),
        _last_signed_in_user(),
    )
    abandoned_carts = materialize(
        sessions.filter(col("outcome") == "cart").select(
            session_id(), "cart_ts", "product_page", "user_id"
        )
    )
    emails = users.groupBy(col("user_id").alias("account")).agg(
        F.min("email").alias("email")
    )
    keyed_carts = abandoned_carts.withColumn("account", id_from_text("user_id"))
    return skew_aware_join(keyed_carts, emails, ["account"], "left").drop("account")


def _last_value_where(value_col: str, condition: Column) -> Column:
    """Aggregate to ``value_col`` from the session's last event matching ``condition``."""
    return max_by(value_col, when(condition, col("event_no")))


def _last_signed_in_user() -> Column:
    """Aggregate to the last signed-in user, since visitors can sign in mid-session."""
    return coalesce(_last_value_where("user_id", is_signed_in()), lit(ANONYMOUS)).alias(
        "user_id"
    )
