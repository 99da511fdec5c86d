"""Identity resolution and audience size estimates. ``events`` is ``staging.batch_events``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from storefront.functions.text import has_content
from storefront.functions.times import day_of
from storefront.operators.graphs import connected_components
from storefront.operators.skew import skew_aware_join
from storefront.sources.scratch import materialize

# HyperLogLog (HLL) sketches use 2 ** 14 buckets: about 0.8% standard error in at most 16 kB.
SKETCH_PRECISION = 14


def resolve_households(events: DataFrame) -> DataFrame:
    """Map each session id to a household: its connected component in the session-user graph.

    The household id is the smallest user id in the component. A session id with no sign-ins has
    a null household id and is reported as one session with zero users.
    """
    session_users = materialize(
        events.filter(has_content("raw_session_id"))
        .select(
            col("raw_session_id").alias("session_id"), col("user_id").try_cast("bigint")
        )
        .distinct()
    )
    # Represent each session by its smallest user id, so only shared sessions produce edges.
    sessions = materialize(
        session_users.groupBy("session_id").agg(
            F.min("user_id").alias("user_id"), (count("user_id") > 1).alias("shared")
        )
    )
    shared_sessions = sessions.filter("shared").select(
        "session_id", col("user_id").alias("b")
    )
    edges = skew_aware_join(
        session_users.withColumnRenamed("user_id", "a"), shared_sessions, ["session_id"]
    )
    components = connected_components(edges.dropna()).withColumnRenamed(
        "node", "user_id"
    )

    def with_household_id(df: DataFrame) -> DataFrame:
        joined = skew_aware_join(df, components, ["user_id"], "left")
        return joined.withColumn("household_id", coalesce("component", "user_id"))

    session_households = with_household_id(sessions)
    user_households = with_household_id(
        session_users.select("user_id").dropna().distinct()
    )
    household_sizes = (
        session_households.unionByName(user_households, allowMissingColumns=True)
        .groupBy("household_id")
        .agg(
            count_if(col("session_id").isNull()).alias("users"),
            count("session_id").alias("sessions"),
        )
    )
    return skew_aware_join(
        session_households, household_sizes, ["household_id"], "left"
    ).select(
        "session_id",
        "household_id",
        zeroifnull("users").alias("household_users"),
        coalesce("sessions", lit(1)).alias("household_sessions"),
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build daily event counts and mergeable HLL sketches of visitors and signed-in users."""

    def build_sketch(column: Column) -> Column:
        # Hash first because HLL sketches reject floats and ignore empty strings.
        return hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), SKETCH_PRECISION
        )

    daily_sketches = events.groupBy(day_of("event_ts").alias("event_date")).agg(
        count("event_ts").alias("event_count"),
        build_sketch(col("raw_session_id")).alias("visitor_sketch"),
        build_sketch(col("user_id")).alias("user_sketch"),
    )
    return daily_sketches.filter("event_count > 0")


def _estimate_distinct_count(sketch_col: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_audience_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct visitors and users over an inclusive date range from daily sketches."""
    return sketches.filter(col("event_date").between(start_date, end_date)).select(
        _estimate_distinct_count("visitor_sketch").alias("visitors"),
        _estimate_distinct_count("user_sketch").alias("users"),
    )


def estimate_active_visitors(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily visitors, plus distinct visitors and users over a trailing window."""
    is_current_day = col("days_back") == 0
    return (
        sketches.withColumn(
            "days_back", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("event_date", "days_back").alias("event_date"))
        .agg(
            F.max(when(is_current_day, col("event_count"))).alias("event_count"),
            F.max(when(is_current_day, hll_sketch_estimate("visitor_sketch"))).alias(
                "visitors"
            ),
            _estimate_distinct_count("visitor_sketch").alias(
                f"visitors_{window_days}d"
            ),
            _estimate_distinct_count("user_sketch").alias(f"users_{window_days}d"),
        )
        .filter(col("event_count").isNotNull())
    )
