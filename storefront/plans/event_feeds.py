"""Export batch page views as JSON and merge them with the clickstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nanvl,
    regexp_replace,
    when,
)

from storefront.functions.text import has_content
from storefront.models.staging import ANONYMOUS
from storefront.operators.skew import salted_join
from storefront.sources.publication import Publication

EVENT_EXPORT = "events"

# Cap the export file size because the live click jobs read each file in full.
MAX_OBJECTS_PER_FILE = 100_000


def safe_session_id() -> Column:
    """Restrict a raw session id to letters, numbers, '-' and '_', with a fallback if missing."""
    sanitized = regexp_replace("session_id", r"[^\p{L}\p{N}_-]", "_")
    fallback = concat_ws("", lit("unknown_"), col("id").cast("string"))
    return (
        when(has_content("session_id"), sanitized)
        .otherwise(fallback)
        .alias("safe_session_id")
    )


def export_events(raw_events: DataFrame, publication: Publication) -> DataFrame:
    """Overwrite the export with one JSON line per event, and read it back.

    Jobs that ingest the publication folder see only the current export.

    Each object includes ``safe_session_id`` alongside the original session id. Sessions share
    files, since a file or folder per session would overload the file system, so no shuffle is
    needed.
    """
    export_df = raw_events.withColumn("user_id", nanvl("user_id", lit(None))).select(
        safe_session_id(), "*"
    )
    options = {"ignoreNullFields": False, "maxRecordsPerFile": MAX_OBJECTS_PER_FILE}
    publication.publish(
        EVENT_EXPORT, publication.draft(export_df, file_format="json", **options)
    )
    return publication.spark.read.json(
        publication.address(EVENT_EXPORT), export_df.schema
    )


def merge_event_feeds(batch_events: DataFrame, click_events: DataFrame) -> DataFrame:
    """Union and deduplicate both feeds, preferring the batch export for event ids found in both."""
    columns = [
        "event_id",
        "user_id",
        "raw_session_id",
        "event_ts",
        "event_action",
        "page_url",
        "browser",
    ]
    truncated_user_id = (col("user_id") - col("user_id") % 1).try_cast("decimal(38,0)")
    user_id_str = coalesce(truncated_user_id.cast("string"), lit(ANONYMOUS))
    batch = batch_events.withColumn("user_id", user_id_str).select(*columns).distinct()
    # After deduplication, the null event id is the only remaining hot key.
    stream_only = salted_join(
        click_events.select(*columns).distinct(),
        batch_events.select("event_id").dropna().distinct(),
        ["event_id"],
        "left_anti",
        is_hot=col("event_id").isNull(),
    )
    return batch.withColumn("feed", lit("batch")).unionByName(
        stream_only.withColumn("feed", lit("stream"))
    )
