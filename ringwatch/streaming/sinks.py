"""Start streaming queries that write to the store.

``every`` is the trigger interval. Pass ``TRIGGER_AVAILABLE_NOW`` to process all available data and then stop,
which suits scheduled jobs.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ringwatch.runtime import files
from ringwatch.runtime.scratch import scratch_scope
from ringwatch.runtime.session import get_local_settings, filter_unset_settings
from ringwatch.sources.schemas import validate_schema
from ringwatch.sources.store import Store
from ringwatch.sources.tables import is_streaming_sink, get_table_path

TRIGGER_EVERY_MINUTE = "1 minute"
TRIGGER_AVAILABLE_NOW = None

# State is never evicted, so keep it on disk in RocksDB rather than on the heap, unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def _start_query(
    writer: DataStreamWriter, store: Store, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a query, setting the streaming defaults only during startup, when it copies the session config."""
    writer = (
        writer.trigger(availableNow=True)
        if every is TRIGGER_AVAILABLE_NOW
        else writer.trigger(processingTime=every)
    )
    with _query_start_lock:
        temp_settings = filter_unset_settings(
            store.spark, {**_STATE_STORE_SETTINGS, **get_local_settings(store.spark)}
        )
        try:
            for name, value in temp_settings.items():
                store.spark.conf.set(name, value)
            return writer.option(
                "checkpointLocation", store.checkpoint_path(job_name)
            ).start()
        finally:
            for name in temp_settings:
                store.spark.conf.unset(name)


def capture(
    stream: DataFrame, store: Store, name: str, every: str | None = TRIGGER_EVERY_MINUTE
) -> StreamingQuery:
    """Append every row, unchanged and exactly once, to the store's table ``name`` using Spark's file sink."""
    validate_schema(stream.schema, name)
    path = get_table_path(store.root, name)
    if not is_streaming_sink(store.spark, store.root, name) and files.list_names(
        store.spark, path, "[!._]*"
    ):
        raise ValueError(
            f"{path} holds rows loaded in batch, which readers would lose if a stream took it over."
        )
    return _start_query(
        stream.writeStream.format("parquet").option("path", path),
        store,
        f"capture_{name}",
        every,
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    store: Store,
    job_name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch_id)`` for each micro-batch not yet committed to the table ``job_name``.

    ``batch_fn`` must therefore write that table last. Its intermediate tables are released after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.table(job_name).has_batch(batch_id):
            # Spark commits a batch's state only once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            batch_fn(batch_df, batch_id)

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        store,
        job_name,
        every,
    )


def start_aggregate_upsert(
    aggregate_df: DataFrame,
    store: Store,
    name: str,
    keys: Sequence[str],
    every: str | None,
    keep: str | None = None,
) -> StreamingQuery:
    """Sync a stored table with a streaming aggregation, upserting only the groups changed by each batch.

    ``keep`` names a boolean column that is not stored: a group stays in the table only while it is true.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.table(name).upsert(batch_df, keys, batch_id, keep)

    return start_foreach_batch(aggregate_df, upsert_batch, store, name, every, "update")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
