"""Predict a session's purchase propensity using only its first event."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by

from storefront.analytics.timelines import (
    SESSION_KEYS,
    build_visitor_timelines,
    is_action,
)
from storefront.functions.times import day_of
from storefront.learning.fitting import train_classifier, with_probability
from storefront.models.sessions import session_id
from storefront.models.staging import click_events, is_signed_in

MODEL_NAME = "purchase_model"
FEATURES = ["traffic_source", "event_action", "browser", "signed_in"]


def build_session_features(raw_clickstream: DataFrame) -> DataFrame:
    """Return each timestamped session's start time, first-event ``FEATURES`` and purchase label."""
    events = click_events(raw_clickstream, extra_keys=["traffic_source"])
    return (
        build_visitor_timelines(
            events.withColumn("signed_in", is_signed_in()), *FEATURES
        )
        .rows()
        .groupBy(*SESSION_KEYS)
        .agg(
            session_id(),
            F.min("event_ts").alias("session_start"),
            bool_or(is_action("purchase")).alias("purchased"),
            *(min_by(feature, "event_no").alias(feature) for feature in FEATURES),
        )
        .filter(col("session_start").isNotNull())
        .drop(*SESSION_KEYS)
    )


def train(openings: DataFrame, cut_off: date, model_path: str) -> None:
    """Train on sessions that start before the cut-off and save the model to a new path."""
    train_df = openings.filter(day_of("session_start") < cut_off)
    train_classifier(train_df, FEATURES, col("purchased"), model_path)


def score(openings: DataFrame, model_path: str) -> DataFrame:
    """Add ``purchase_probability`` from a saved model."""
    return with_probability(openings, model_path, "purchase_probability")
