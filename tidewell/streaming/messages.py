"""Consumers of the character topic. Each takes messages returned by `sources.topic.subscribe`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    sha2,
    unhex,
    zeroifnull,
)

from tidewell.characters.fields import typed_columns
from tidewell.functions.text import parse_integer
from tidewell.operators.chunks import deduplicate_within_chunks
from tidewell.operators.ordered import last_before, max_before, with_running
from tidewell.operators.parsing import with_json_fields
from tidewell.plans.rules import Rule, convertible, not_null
from tidewell.plans.table import TablePlan
from tidewell.sources.schemas import CHARACTER, CHARACTER_FIELDS
from tidewell.sources.topic import decode
from tidewell.storage.files import Location
from tidewell.streaming.replicas import replicate_stream
from tidewell.streaming.sinks import (
    append_available_now,
    run_available_now,
    build_file_sink,
    build_upsert_sink,
)

CHARACTER_STATES = TablePlan(
    name="character_states",
    columns=[*CHARACTER, "sent_at"],
    keys=["id"],
    transform=typed_columns,
    shape_rules=[Rule("is_object", "required", lambda is_object: ~is_object)],
    constraints=[not_null("id"), convertible("id", "number", parse_integer)],
    version=["sent_at", "partition_no", "msg_offset"],
)


def write_text_to_files(messages: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Write non-tombstone message values to text files and return all lines written so far.

    Resumes from the checkpoint if one exists.

    Raises:
        FileExistsError: The output directory is not empty, but the checkpoint is missing or empty.
    """
    spark = messages.sparkSession
    if (
        Location(spark, path).last_child()
        and not Location(spark, checkpoint).last_child()
    ):
        raise FileExistsError(f"{path} holds data that does not belong to {checkpoint}")
    run_available_now(
        spark,
        build_file_sink(decode(messages).select("value"), path, checkpoint, "text"),
    )
    return spark.read.text(path)


def write_text_to_table(messages: DataFrame, path: str, table: str) -> None:
    """Append new non-tombstone messages to the `value` column of an external catalog table.

    Data is stored as Parquet, so a multiline value stays in one row. If the table already exists,
    its location is updated to point to these files.
    """
    spark = messages.sparkSession
    schema = append_available_now(decode(messages).select("value"), path).schema
    data_path = f"{path}/rows"
    if spark.catalog.tableExists(table):
        sql_params = {"table": table, "files": Location(spark, data_path).qualified()}
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :files", sql_params)
    else:
        spark.catalog.createTable(
            table, Location(spark, data_path).qualified(), "parquet", schema
        )


def ingest_messages(messages: DataFrame, path: str, run_no: int) -> DataFrame:
    """Append messages not consumed by an earlier run and return all ingested messages."""
    decoded_df = decode(messages).drop("sent_at").withColumn("run_no", lit(run_no))
    return append_available_now(decoded_df, path)


def deduplicate_messages(messages: DataFrame, path: str) -> DataFrame:
    """Append the first occurrence of each value and return the full deduplicated table.

    Duplicates are dropped however late they arrive. The state store holds SHA-256 digests instead
    of values.
    """
    digest = unhex(sha2("value", 256))
    hashed_df = decode(messages).select(
        "value", "partition_no", "msg_offset", digest.alias("digest")
    )
    deduplicated_df = deduplicate_within_chunks(hashed_df, ["digest"]).dropDuplicates(
        ["digest"]
    )
    return append_available_now(deduplicated_df.drop("digest"), path)


def upsert_characters(messages: DataFrame, path: str) -> None:
    """Upsert each character's latest state into a typed table.

    Messages that are not JSON objects or lack a valid id go to the table's quarantine as dead
    letters, with their partition and offset.
    """
    parsed_df = with_json_fields(decode(messages), "value", CHARACTER_FIELDS)
    replicate_stream(CHARACTER_STATES, parsed_df, path)


def count_teams(messages: DataFrame, path: str) -> None:
    """Maintain a running count of JSON objects, grouped by the unsplit `Teams` value."""
    counts_df = (
        with_json_fields(decode(messages), "value", ["Teams"])
        .filter("is_object")
        .groupBy(col("Teams").alias("teams"))
        .agg(count("*").alias("count"), F.max("sent_at").alias("last_sent_at"))
    )
    run_available_now(
        messages.sparkSession, build_upsert_sink(counts_df, path, ["teams"])
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report a batch's size, tombstones, offset gaps and out-of-order messages per partition."""
    sizes_df = messages.select(
        "partition_no", "msg_offset", "sent_at", length("msg_value").alias("bytes")
    )
    with_previous_df = with_running(
        sizes_df,
        ["partition_no"],
        ["msg_offset"],
        previous=last_before("msg_offset"),
        latest=max_before("sent_at"),
    )
    gap_size = col("msg_offset") - col("previous") - 1
    return with_previous_df.groupBy("partition_no").agg(
        count("*").alias("message_count"),
        count_if(isnull("bytes")).alias("tombstones"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gap_count"),
        zeroifnull(F.sum(gap_size)).alias("missing_offsets"),
        count_if(col("sent_at") < col("latest")).alias("out_of_order"),
        zeroifnull(F.sum("bytes")).alias("value_bytes"),
    )
