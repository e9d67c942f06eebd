"""Streaming sinks with durable checkpoints, so restarts neither lose nor duplicate data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewell.session import temporary_defaults
from tidewell.storage.files import Location
from tidewell.storage.store import ROWS, Store

STREAM_DEFAULTS = {
    # State grows with the data, so it is kept on disk rather than on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No output here waits for a watermark, and the next non-empty micro-batch evicts expired state.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Spark's default checkpoint handling spawns several processes per file on a local filesystem,
# which already provides atomic renames and checksums.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Sink:
    """A configured stream writer and its checkpoint location."""

    writer: DataStreamWriter
    checkpoint: str

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start the query with the `availableNow` trigger."""
        is_local = Location(spark, self.checkpoint).is_local()
        writer = self.writer.trigger(availableNow=True)
        with temporary_defaults(
            spark, STREAM_DEFAULTS | (LOCAL_DISK_DEFAULTS if is_local else {})
        ):
            return writer.start(checkpointLocation=self.checkpoint)


def run_available_now(spark: SparkSession, *sinks: Sink) -> None:
    """Run queries concurrently until each has processed the data available when it started."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.start(spark))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_file_sink(
    df: DataFrame, path: str, checkpoint: str, file_format: str = "parquet"
) -> Sink:
    """Build an append-only file sink. Spark's metadata log hides failed or replayed batches."""
    return Sink(df.writeStream.format(file_format).option("path", path), checkpoint)


def append_available_now(df: DataFrame, path: str) -> DataFrame:
    """Append the available data to the Parquet table under `path` and return the full table."""
    spark = df.sparkSession
    run_available_now(spark, build_file_sink(df, f"{path}/rows", f"{path}/checkpoint"))
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


def build_store_sink(
    df: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame, Store], object],
    output_mode: str = "append",
) -> Sink:
    """Build a sink that applies each micro-batch to the store at `path` using `write_batch`.

    The batch ID is published with its data, so each batch is committed exactly once. The checkpoint
    is kept inside the store because batch IDs are only meaningful relative to that checkpoint.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, path)
        if batch_id <= store.state.get("batch_no", -1):
            # A replayed batch must still be executed so stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(batch_df, store)
        store.state["batch_no"] = batch_id
        store.publish()

    return Sink(
        df.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        f"{path}/checkpoint",
    )


def build_upsert_sink(aggregated_df: DataFrame, path: str, keys: Sequence[str]) -> Sink:
    """Build a sink that upserts a streaming aggregate, writing only each batch's changed groups."""
    table = Store(aggregated_df.sparkSession, path)
    if ROWS not in table:
        table.declare(ROWS, aggregated_df.schema, keys)
        table.publish()
    return build_store_sink(
        aggregated_df,
        path,
        lambda updates_df, store: store.append(ROWS, updates_df),
        "update",
    )
