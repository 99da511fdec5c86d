"""Clickstream navigation analysis: action transitions, journey paths and PageRank.

All reports take click events and exclude those without a raw session id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    inline,
    lit,
    min_by,
    regexp_count,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from storefront.analytics.timelines import (
    SESSION_KEYS,
    build_visitor_timelines,
    with_last_in_session,
)
from storefront.functions.text import page_path
from storefront.operators.graphs import page_rank
from storefront.sources.scratch import materialize

# Sentinel labels for session start, session exit and a null action in transitions and paths.
START = "(start)"
EXIT = "(exit)"
NO_ACTION = "(none)"

# Paths are assembled from chunks of at most this many events.
EVENTS_PER_PATH_CHUNK = 10_000


def count_journey_transitions(events: DataFrame) -> DataFrame:
    """Compute action transition counts and probabilities, including session starts and exits."""
    previous_action = col("previous_action")
    action = col("action")
    count = col("count")

    def build_transition(source: Column, target: Column, weight: Column) -> Column:
        return struct(
            source.alias("from_action"), target.alias("to_action"), weight.alias("n")
        )

    # Count every event as an exit, then subtract those followed by another event in the session.
    transition_deltas = array(
        build_transition(coalesce(previous_action, lit(START)), action, count),
        build_transition(action, lit(EXIT), count),
        build_transition(previous_action, lit(EXIT), -count),
    )
    transitions = (
        _get_action_transitions(events)
        .groupBy(previous_action, action)
        .count()
        .select(inline(transition_deltas))
        .groupBy("from_action", "to_action")
        .agg(F.sum("n").alias("transitions"))
        .filter("transitions > 0")
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_action"))
    return transitions.withColumn("share", col("transitions") / total_outgoing)


def find_top_journey_paths(
    events: DataFrame, count: int = 100, piece_events: int = EVENTS_PER_PATH_CHUNK
) -> DataFrame:
    """Return the most common session paths, collapsing consecutive duplicate actions.

    A crawler's path may not fit in memory, so a long path is concatenated only if it could still
    rank in the top ``count``, based on its prefix and the number of paths of the same length.
    """
    steps = _get_action_transitions(events).filter(
        ~col("action").eqNullSafe(col("previous_action"))
    )
    pieces = materialize(
        steps.groupBy(
            *SESSION_KEYS, floor(col("event_no") / piece_events).alias("piece")
        ).agg(_concat_ordered_path("event_no", "action").alias("text"))
    )
    # Count separators in the text so equal paths have equal lengths even if an action contains ">".
    path_length = F.sum(regexp_count("text", lit(">")) + 1)
    path_lengths = pieces.groupBy(*SESSION_KEYS).agg(path_length.alias("length"))
    is_long = col("length") > piece_events
    total_sessions, has_long_paths = path_lengths.select(
        F.count("*"), bool_or(is_long)
    ).first()
    if has_long_paths:
        pieces = _prune_long_paths(
            pieces, materialize(path_lengths.filter(is_long)), count
        )
    # The unpartitioned window is safe because only the top paths remain.
    return _most_common_paths(pieces, count).select(
        row_number()
        .over(Window.orderBy(desc("sessions"), "journey_path"))
        .alias("path_rank"),
        "journey_path",
        "sessions",
        try_divide("sessions", lit(total_sessions)).alias("share"),
    )


def compute_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each page, using visitors' page transitions as weighted edges.

    A page is a URL without its query string. Transitions link different pages within a session.
    """
    page = col("page")
    previous_page = col("came_from")
    timelines = build_visitor_timelines(events, page_path("page_url").alias("page"))
    # Keep entry views and reloads with a null source so their pages still appear as nodes.
    inbound_counts = materialize(
        with_last_in_session(timelines, "came_from", page)
        .filter(page.isNotNull())
        .groupBy(
            when(previous_page != page, previous_page).alias("source"),
            page.alias("target"),
        )
        .agg(count_if(previous_page != page).alias("weight"))
    )
    edges = inbound_counts.filter(col("source").isNotNull())
    nodes = (
        inbound_counts.selectExpr(
            "target AS node", "weight AS moves_in", "0 AS weight_out"
        )
        .union(
            edges.selectExpr("source AS node", "0 AS moves_in", "weight AS weight_out")
        )
        .groupBy("node")
        .agg(
            F.sum("moves_in").alias("moves_in"), F.sum("weight_out").alias("weight_out")
        )
    )
    return page_rank(nodes, edges, iterations, damping).select(
        col("node").alias("page"),
        "score",
        "moves_in",
        col("weight_out").alias("moves_out"),
    )


def _get_action_transitions(events: DataFrame) -> DataFrame:
    """Return events with ``action`` and ``previous_action`` (null at the start of a session)."""
    previous_action = when(col("is_new_session_flag") == 0, col("previous_action"))
    return (
        build_visitor_timelines(
            events, coalesce("event_action", lit(NO_ACTION)).alias("action")
        )
        .previous(previous_action=col("action"))
        .derive(previous_action=previous_action)
        .rows()
    )


def _concat_ordered_path(position: str, text: str) -> Column:
    """Aggregate ``text`` values into a single path string, ordered by ``position``."""
    return array_join(sort_array(collect_list(struct(position, text)))[text], ">")


def _most_common_paths(pieces: DataFrame, count: int) -> DataFrame:
    paths = pieces.groupBy(*SESSION_KEYS).agg(
        _concat_ordered_path("piece", "text").alias("journey_path")
    )
    path_counts = paths.groupBy("journey_path").agg(F.count("*").alias("sessions"))
    return path_counts.orderBy(desc("sessions"), "journey_path").limit(count)


def _prune_long_paths(
    pieces: DataFrame, long_paths: DataFrame, count: int
) -> DataFrame:
    """Drop long paths that cannot outrank any of the top ``count`` short paths.

    The number of paths with the same length is an upper bound on a long path's frequency.
    """
    short_pieces = pieces.join(long_paths, list(SESSION_KEYS), "left_anti")
    top_paths = _most_common_paths(short_pieces, count).collect()
    if not top_paths or len(top_paths) < count:
        return pieces
    cutoff_path, cutoff_sessions = top_paths[-1]
    prefixes = (
        pieces.join(long_paths, list(SESSION_KEYS))
        .groupBy(*SESSION_KEYS, "length")
        .agg(min_by("text", "piece").alias("beginning"))
    )
    # A path that sorts after the cutoff path loses the tie-break, so it needs one more session.
    min_sessions = cutoff_sessions + (col("beginning") >= cutoff_path).cast("long")
    candidates = prefixes.join(long_paths.groupBy("length").count(), "length")
    return pieces.join(
        candidates.filter(col("count") < min_sessions), list(SESSION_KEYS), "left_anti"
    )
