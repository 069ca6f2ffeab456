"""Helpers for running streaming queries that merge micro-batches into a state directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakerecon.model import PAGE_KEY
from lakerecon.scaling.keyed import to_upserts
from lakerecon.session import overridden
from lakerecon.sources.scratch import scratch_scope, materialize
from lakerecon.sources.state import StoredTable, VersionedTables

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` caps the files per micro-batch; the default is all available files. With a
    ``poll_interval`` such as ``"30 seconds"``, the query runs until it is stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    name: str,
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    store: VersionedTables,
    trigger_config: Pace,
) -> None:
    """Call ``merge_batch``, which must be idempotent, with each micro-batch and its batch ID.

    The checkpoint is stored in the state directory, so both are retained or deleted together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        with scratch_scope(store.spark):
            merge_batch(batch_df, batch_id)

    interval = trigger_config.poll_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with (
        overridden(
            store.spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        overridden(
            store.spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        query = writer.start(
            checkpointLocation=f"{store.folder.uri}/checkpoints/{name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    name: str,
    aggregate_df: DataFrame,
    table: StoredTable,
    store: VersionedTables,
    trigger_config: Pace,
) -> DataFrame:
    """Upsert a streaming aggregation's results into a stored table and return the table."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.commit(merge={table: to_upserts(materialize(batch_df))})

    run_stream(name, aggregate_df, merge_batch, store, trigger_config)
    return store.read(table)


def define_page_table(name: str, decoded_pages: DataFrame) -> StoredTable:
    """Define a table for decoded API pages.

    Each row holds hundreds of entries, so the row limit per Parquet page is kept low.
    """
    return StoredTable(
        name, tuple(PAGE_KEY), decoded_pages.schema.toDDL(), rows_per_page=16
    )
