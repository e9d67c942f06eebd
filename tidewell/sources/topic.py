"""Read and write message topics backed by Kafka or by a directory of files that emulates it."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidewell.functions.text import decode_utf8
from tidewell.functions.times import as_wall_time
from tidewell.session import configure_session
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import MESSAGE
from tidewell.storage.files import Location

KAFKA = "kafka"

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a task.
_ROW_IN_TASK_MASK = 2**33 - 1


def subscribe(spark: SparkSession, topic: Endpoint) -> DataFrame:
    """Stream the topic with the `MESSAGE` schema, from the earliest offsets by default."""
    if topic.format != KAFKA:
        return topic.read_stream(spark, MESSAGE)
    return _from_kafka(
        configure_session(spark).readStream.load(
            format=KAFKA, **_consumer_options(topic)
        )
    )


def read_messages(spark: SparkSession, topic: Endpoint) -> DataFrame:
    """Read the topic's current messages as a batch with the `MESSAGE` schema."""
    if topic.format != KAFKA:
        return topic.read(spark, MESSAGE)
    return _from_kafka(
        configure_session(spark).read.load(format=KAFKA, **_consumer_options(topic))
    )


def decode(messages: DataFrame) -> DataFrame:
    """Drop tombstones and decode the remaining payloads as UTF-8 into `value`."""
    return messages.filter(isnotnull("msg_value")).select(
        "partition_no", "msg_offset", "sent_at", decode_utf8("msg_value").alias("value")
    )


def publish(df: DataFrame, topic: Endpoint) -> None:
    """Publish the `value` of each row as one message without a key.

    For a file-backed topic, each write task acts as a partition, and offsets continue after the
    highest existing offset.
    """
    if topic.format == KAFKA:
        topic.append(df.select("value"))
        return
    row_in_task = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    messages = df.select(
        (row_in_task + _get_next_offset(df.sparkSession, topic)).alias("msg_offset"),
        spark_partition_id().cast("bigint").alias("partition_no"),
        lit(PurePosixPath(topic.path).name).alias("topic"),
        lit(None).cast("binary").alias("msg_key"),
        col("value").cast("binary").alias("msg_value"),
        as_wall_time(current_timestamp()).alias("sent_at"),
    )
    topic.append(messages)


def _consumer_options(topic: Endpoint) -> dict[str, str]:
    """Build Kafka reader options. The connector uses `topic` to write but `subscribe` to read."""
    options = {"startingOffsets": "earliest", **topic.options}
    if "topic" in options:
        options.setdefault("subscribe", options.pop("topic"))
    return options


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        as_wall_time("timestamp").alias("sent_at"),
    )


def _get_next_offset(spark: SparkSession, folder: Endpoint) -> int:
    if not Location(spark, folder.path).exists():
        return 0
    max_offset = folder.read(spark, MESSAGE).agg(F.max("msg_offset")).first()[0]
    return 0 if max_offset is None else max_offset + 1
