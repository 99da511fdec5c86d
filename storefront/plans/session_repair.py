"""Incrementally update the sessions and journey tables with new and late-arriving events.

Each commit to a table checkpoints the source table version it reflects, so the next run can resume
from the right point after an interruption.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from storefront.functions.text import id_from_text
from storefront.models.sessions import (
    SESSION_COLUMNS,
    fct_clickstream_sessions,
    session_id,
    sessionize,
    visitor_timelines,
)
from storefront.models.staging import click_events
from storefront.operators.skew import skew_aware_join
from storefront.sources.schemas import LINE_KEY, RAW_CLICKSTREAM
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Table, Warehouse

SESSIONS = "sessionized_clicks"
ACCOUNTS = "journey_accounts"
JOURNEY = "fct_clickstream_sessions"

# The journey table has no source line key, so these columns serve as its upsert key.
_JOURNEY_KEY = ["event_id", "enhanced_session_id", "event_ts"]


def refresh_journey(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Refresh the sessions table, then upsert the journey rows whose event or customer changed.

    A full rebuild happens only on the first run or after the raw click table is overwritten.
    """
    refresh_sessions(warehouse)
    _store_account_digests(warehouse.table(ACCOUNTS), users)
    sessions = warehouse.table(SESSIONS)
    journey = warehouse.table(JOURNEY)
    sources = {"sessions": sessions, "accounts": warehouse.table(ACCOUNTS)}
    progress = {name: table.version for name, table in sources.items()}
    applied_versions = journey.progress if isinstance(journey.progress, dict) else {}
    changes = {
        name: table.changed_since(applied_versions.get(name, 0))
        for name, table in sources.items()
        if table.has_changed_since(applied_versions.get(name, 0))
    }
    if not changes:
        return journey.read()
    if any(df is None for df in changes.values()):
        journey.overwrite(
            fct_clickstream_sessions(sessions.read(), users), progress=progress
        )
        return journey.read()

    if "accounts" in changes:
        changes["accounts"] = _filter_events_by_account(
            sessions.read(), changes["accounts"]
        )
    # A session id identifies its visitor, so events with these keys are in the same partitions.
    key_dfs = (
        events.select("raw_session_id", *_JOURNEY_KEY) for events in changes.values()
    )
    keys = materialize(reduce(DataFrame.union, key_dfs).distinct())
    key = struct(*_JOURNEY_KEY).alias("key")
    events = (
        sessions.read_near(keys)
        .select("*", key)
        .join(keys.select(key), "key", "left_semi")
    )
    updates = fct_clickstream_sessions(events, users)
    journey.upsert(updates, _JOURNEY_KEY, deleted_keys=keys, progress=progress)
    return journey.read()


def _store_account_digests(accounts: Table, users: DataFrame) -> None:
    """Store a per-user digest of the user columns in the journey table, for change detection."""
    row_json = to_json(struct("user_id", "first_name", "last_name", "email"))
    digest = F.sum(xxhash64(row_json).cast("decimal(28,0)")).alias("digest")
    users = users.filter(col("user_id").isNotNull())
    checksum = str(users.agg(digest).first()[0])
    if checksum != accounts.progress:
        current = users.groupBy(col("user_id").alias("account")).agg(digest)
        stored = accounts.read_or_empty(current)
        deleted = stored.join(current, "account", "left_anti")
        accounts.upsert(
            current.subtract(stored),
            ["account"],
            deleted_keys=deleted,
            progress=checksum,
        )


def _filter_events_by_account(events: DataFrame, accounts: DataFrame) -> DataFrame:
    user_events = events.withColumn("account", id_from_text("user_id")).dropna(
        subset="account"
    )
    return skew_aware_join(user_events, accounts, ["account"], "left_semi")


def refresh_sessions(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the sessionized events from the raw click table.

    A late event can start a session or merge two, renumbering the visitor's later sessions. Only
    changed rows are written, and the result matches a full rebuild. Returns the events that are
    new or whose session id changed; if the raw table was overwritten, all events count as new.
    """
    raw = warehouse.table(RAW_CLICKSTREAM)
    sessions = warehouse.table(SESSIONS)
    if not raw.has_changed_since(sessions.progress):
        return _sessions_as_inserts(sessions).limit(0)
    if (new_lines := raw.changed_since(sessions.progress)) is None:
        rebuilt = sessionize(click_events(raw.read()))
        sessions.overwrite(rebuilt, progress=raw.version, partitioned=True)
        return _sessions_as_inserts(sessions)

    new_events = materialize(click_events(new_lines))
    stored_events = sessions.read_near(new_events)
    recomputed = _resume_sessionization(
        _get_affected_timelines(stored_events, new_events)
    )
    has_changed = ~struct(*SESSION_COLUMNS).eqNullSafe(col("before"))
    changes = materialize(
        recomputed.filter(has_changed).select(*stored_events.columns, "before")
    )
    sessions.upsert(changes.drop("before"), LINE_KEY, progress=raw.version)
    return _diff_sessions(changes)


def _sessions_as_inserts(sessions: Table) -> DataFrame:
    null_struct = lit(None).cast("struct<enhanced_session_id string>")
    return _diff_sessions(sessions.read().withColumn("before", null_struct))


def _get_affected_timelines(
    stored_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return new events and the stored events they can affect, with old values in ``before``.

    Events before a visitor's first new event cannot change. They are collapsed into one summary
    row with the last timestamp and ``closed_sessions`` count, to avoid re-sorting a long history.
    """
    # Hashing makes the join key null-safe; a collision only reprocesses some extra events.
    visitor_key = xxhash64("raw_session_id").alias("visitor")
    event_ts = col("event_ts")
    cutoffs = new_events.groupBy(visitor_key).agg(F.min(event_ts).alias("first_new_ts"))
    affected = skew_aware_join(
        stored_events.select("*", visitor_key), cutoffs, ["visitor"]
    )
    # Null timestamps sort last for both stored and new events.
    is_before_cutoff = coalesce(event_ts < col("first_new_ts"), event_ts.isNotNull())

    closed_sessions = (F.sum("is_new_session_flag") - 1).alias("closed_sessions")
    history_by_visitor = affected.filter(is_before_cutoff).groupBy("raw_session_id")
    summary_rows = history_by_visitor.agg(
        F.max(event_ts).alias("event_ts"), closed_sessions
    )
    return (
        affected.filter(~is_before_cutoff)
        .select(*new_events.columns, struct(*SESSION_COLUMNS).alias("before"))
        .unionByName(new_events, allowMissingColumns=True)
        .unionByName(summary_rows, allowMissingColumns=True)
    )


def _resume_sessionization(timelines: DataFrame) -> DataFrame:
    """Sessionize the output of ``_get_affected_timelines``.

    Session numbering continues from the summary rows, which are then dropped.
    """
    return (
        visitor_timelines(timelines)
        .running_sum(skipped_sessions=zeroifnull("closed_sessions"))
        .derive(session_no=col("session_no") + col("skipped_sessions"))
        .rows()
        .filter(col("closed_sessions").isNull())
        .select("*", session_id())
    )


def _diff_sessions(events: DataFrame) -> DataFrame:
    """Return the events that are new or whose session id changed.

    ``before`` holds an event's previously stored session columns, or null if the event is new.
    """
    is_new = col("before").isNull()
    old_id = col("before.enhanced_session_id")
    new_id = col("enhanced_session_id")
    return events.filter(is_new | ~old_id.eqNullSafe(new_id)).select(
        *LINE_KEY,
        "event_id",
        old_id.alias("old_session_id"),
        new_id.alias("new_session_id"),
        when(is_new, "added").otherwise("renumbered").alias("change_kind"),
    )
