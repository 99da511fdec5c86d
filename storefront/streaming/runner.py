"""Run streaming queries that write their micro-batches to a warehouse table."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storefront.sources.scratch import scratch_scope
from storefront.sources.warehouse import Table

logger = logging.getLogger(__name__)

# Unbounded state outgrows the heap, so default to RocksDB unless the session config overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults; a query copies the session config when it starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    df: DataFrame,
    target: Table,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` with each micro-batch of new rows or updated aggregates, and its id.

    If ``every`` sets a trigger interval, such as '1 minute', the query keeps running. Otherwise the
    call blocks until all available data is processed. The checkpoint is stored in the target
    table's folder, so a later call resumes from it and replays any interrupted batch.
    """

    def apply_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            apply_batch(batch_df, batch_id)
        logger.info("Applied batch %d to %s", batch_id, target.location)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(apply_in_scope)
        .trigger(**trigger)
    )
    with _use_state_settings(df.sparkSession):
        query = writer.start(checkpointLocation=f"{target.location}/_checkpoint")
    if not every:
        query.awaitTermination()
    return query
