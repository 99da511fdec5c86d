"""Ingestion audits for the raw clickstream table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnan,
    lit,
    octet_length,
    schema_of_variant,
    when,
    zeroifnull,
)

from storefront.functions.money import sum_or_zero
from storefront.functions.times import timestamp_ntz_literal, day_of
from storefront.models.staging import ANONYMOUS, click_events
from storefront.sources.schemas import DATASETS


def audit_click_table(raw_clickstream: DataFrame) -> DataFrame:
    """Return one row with the table's volume, freshness, defect counts and largest session size."""
    is_event = col("is_event")
    defect_conditions = {
        "non_event_rows": ~is_event,
        "null_id_events": is_event & col("event_id").isNull(),
        "null_time_events": is_event & col("event_ts").isNull(),
        "null_session_events": is_event & col("raw_session_id").isNull(),
        "anonymous_events": is_event & (col("user_id") == ANONYMOUS),
    }
    session_stats = (
        click_events(raw_clickstream, keep_other_lines=True)
        .groupBy("raw_session_id")
        .agg(
            count_if(is_event).alias("events"),
            *(
                count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ),
        )
    )
    file_stats = _summarize_by_file(raw_clickstream)
    return file_stats.unionByName(session_stats, allowMissingColumns=True).select(
        sum_or_zero("row_count").alias("row_count"),
        count("metadata_filename").alias("file_count"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        *(sum_or_zero(name).alias(name) for name in defect_conditions),
        zeroifnull(F.max("events")).alias("largest_session_events"),
    )


def get_recent_loads(
    raw_clickstream: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Summarize files loaded in the lookback window ending at ``now`` (default: latest load)."""
    end = (
        timestamp_ntz_literal(now)
        if now
        else raw_clickstream.select(F.max("ingested_at")).scalar()
    )
    return _summarize_by_file(
        raw_clickstream.filter(col("ingested_at").between(end - lit(lookback), end))
    )


def get_recent_load_history(
    history: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return load history for the lookback window ending at ``now`` (default: current time)."""
    end = timestamp_ntz_literal(now)
    return history.filter(col("loaded_at").between(end - lit(lookback), end))


def summarize_daily_loads(raw_clickstream: DataFrame) -> DataFrame:
    """Return row, file and byte counts and the latest load time for each ingestion date."""
    return raw_clickstream.groupBy(day_of("ingested_at").alias("ingest_date")).agg(
        count("*").alias("row_count"),
        count_distinct("metadata_filename").alias("source_files"),
        F.sum(octet_length("event_data")).alias("payload_bytes"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def profile_payloads(click_payloads: DataFrame) -> DataFrame:
    """Return the row count and ingestion time range for each top-level key and JSON type.

    Payloads are schemaless, so this is how schema drift (new, renamed or retyped fields) surfaces.
    An unquoted NaN counts as null. ``declared`` is true for keys in the events export schema.
    """
    inferred_type = schema_of_variant("value")
    is_nan = (inferred_type == "DOUBLE") & isnan(col("value").try_cast("double"))
    spark_type = when(col("value").isNull() | is_nan, "VOID").otherwise(inferred_type)
    type_stats = (
        click_payloads.select(
            "ingested_at", explode("payload").alias("payload_key", "value")
        )
        .groupBy("payload_key", spark_type.alias("spark_type"))
        .agg(*_load_aggregates())
    )
    json_type = (
        when(col("spark_type") == "VOID", "null")
        .when(col("spark_type") == "STRING", "string")
        .when(col("spark_type") == "BOOLEAN", "boolean")
        .when(col("spark_type").startswith("OBJECT"), "object")
        .when(col("spark_type").startswith("ARRAY"), "array")
        .otherwise("number")
    )
    return type_stats.groupBy("payload_key", json_type.alias("json_type")).agg(
        col("payload_key").isin(DATASETS["events"].names).alias("declared"),
        F.sum("row_count").alias("row_count"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def _load_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]


def _summarize_by_file(raw_clickstream: DataFrame) -> DataFrame:
    return raw_clickstream.groupBy("metadata_filename").agg(*_load_aggregates())
