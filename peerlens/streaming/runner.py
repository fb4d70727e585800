"""Helpers for starting streams. Each checkpoint is stored in its sink table, so both are kept or deleted together."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from peerlens.session import using_settings
from peerlens.sources.scratch import scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, table_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. '5 minutes'); if unset, process available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    table_path: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch and then cleans up the batch's scratch tables.

    `handler` must be idempotent because batches can be replayed. Unless the session configures a state store
    provider, RocksDB is used so that state does not have to fit in executor memory.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            handler(batch_df)

    spark = stream.sparkSession
    with using_settings(
        spark,
        {STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, ROCKSDB_PROVIDER)},
    ):
        return start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch),
            table_path,
            every,
        )
