"""Run streaming queries that write to a store with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.sizing import effective_shuffle_partitions
from tillbook.sinks.store import Store
from tillbook.storage.scratch import materialize, scratch_scope

# Deduplication state never expires, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCH_BYTES_PER_TASK = 128 * 1024 * 1024

_settings_lock = threading.Lock()


def read_stream(
    spark: SparkSession, inbox: str, schema: str, *, in_order: bool = False
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories.

    A backlog is processed in micro-batches sized for the cluster. With ``in_order``, each batch
    reads all available files instead, since the files of a single delivery can arrive out of order.
    """
    reader = spark.readStream.schema(schema)
    if not in_order:
        max_batch_bytes = BATCH_BYTES_PER_TASK * effective_shuffle_partitions(spark)
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(str(inbox), recursiveFileLookup=True)


def start_stream(
    stream: DataFrame,
    store_dir: str,
    process_batch: Callable[[Store, DataFrame], object],
    interval: str | None = None,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that stages changes via ``process_batch`` and commits them with the batch ID.

    Spark replays its last micro-batch after a restart, so committed batch IDs are skipped. The
    query's checkpoint is kept inside the store directory so that the two stay together.

    Args:
        interval: The trigger interval, such as ``1 minute``. If omitted, the query processes all
            available data and then stops.
        stateful: Whether the query is stateful, in which case each batch is materialized because
            it must be computed exactly once.
    """
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, store_dir)
        with scratch_scope(spark):
            df = materialize(batch, spark) if stateful else batch
            if batch_id > store.progress.get("batch_id", -1):
                process_batch(store, df)
                store.commit(batch_id=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    with _temporary_state_settings(spark) if stateful else nullcontext():
        return writer.start(checkpointLocation=f"{store_dir}/stream")


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings to the session, preserving user overrides.

    A query copies the session config when it starts, so the original values can be restored
    immediately afterwards.
    """
    with _settings_lock:
        query_settings = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        query_settings["spark.sql.shuffle.partitions"] = str(
            effective_shuffle_partitions(spark)
        )
        original_settings = {key: spark.conf.get(key, None) for key in query_settings}
        try:
            _apply_settings(spark, query_settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
