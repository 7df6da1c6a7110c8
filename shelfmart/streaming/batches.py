"""Helpers for running streaming queries that write micro-batches to tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmart.session import changed_settings, runs_in_one_process
from shelfmart.sources.folders import Folder
from shelfmart.sources.scratch import materialize, short_lived_scratch
from shelfmart.sources.tables import Table

# Takes a micro-batch and a batch label that is stable across replays.
BatchWriter = Callable[[DataFrame, str], None]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_ROCKSDB = f"{_STREAMING}.state.RocksDBStateStoreProvider"
_PLAIN_RENAMES = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, the query processes all available files and then stops.
    """

    location: str
    interval: str | None = None


def _state_settings(spark: SparkSession, progress: Progress) -> dict[str, str | int]:
    """Return the state store settings, which are fixed when the query first starts.

    Clusters use RocksDB so that state can exceed memory. In local mode, state partitions are capped
    at the core count: they are never coalesced, and every batch writes files for each of them.
    """

    def conf_or_default(setting: str, default: str) -> dict[str, str]:
        return {setting: spark.conf.get(setting, None) or default}

    if not runs_in_one_process(spark):
        return conf_or_default("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    partitions_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    settings = {partitions_key: min(int(spark.conf.get(partitions_key)), cores)}
    if Folder(spark, progress.location).uri().startswith("file:"):
        # On a local disk, Spark's default manager spawns several processes per file rename.
        manager_key = "spark.sql.streaming.checkpointFileManagerClass"
        settings |= conf_or_default(manager_key, _PLAIN_RENAMES)
    return settings


def start_stream(
    df: DataFrame, batch_writer: BatchWriter, progress: Progress, mode: str = "append"
) -> StreamingQuery:
    """Start the query. `batch_writer` must be idempotent: a restart can replay the last batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(batch_df.sparkSession):
            batch_writer(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": progress.interval}
        if progress.interval
        else {"availableNow": True}
    )
    with changed_settings(df.sparkSession, _state_settings(df.sparkSession, progress)):
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", progress.location)
            .trigger(**trigger)
            .start()
        )


def await_termination(query: StreamingQuery) -> int:
    """Wait for the query to end. Log rows dropped by a watermark and return their total count."""
    total_dropped = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(5)
        for batch in query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            )
            if dropped and batch.batchId > last_batch_id:
                _log.warning(
                    "Batch %d dropped %d rows that came too late.",
                    batch.batchId,
                    dropped,
                )
                total_dropped = total_dropped + dropped
                last_batch_id = batch.batchId
    return total_dropped


def start_upsert_stream(
    totals: DataFrame, table: Table, key: Sequence[str], progress: Progress
) -> StreamingQuery:
    """Upsert a streaming aggregate's updated rows. They hold totals, so replays are idempotent."""

    def upsert(batch_df: DataFrame, _batch_label: str) -> None:
        updates = materialize(batch_df)
        table.replace(
            table.read().join(updates, list(key), "left_anti").unionByName(updates)
        )

    return start_stream(totals, upsert, progress, mode="update")
