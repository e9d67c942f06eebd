"""Streaming jobs over a data directory.

Jobs stream a table directly from its files or from the caller's `source`, and resume when rerun
with the same `output`. If a table's files cannot provide the batching or ordering that a job needs,
its new rows are replayed in batches, with a query restart after each.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidewell.plans.schedule import RUN_TIMES
from tidewell.plans.shop import SUPPORT_TICKETS, USER_SESSIONS
from tidewell.plans.views import SUPPORT_EFFICIENCY
from tidewell.replication.load import read_rows
from tidewell.replication.views import read_incremental_view
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import TABLES
from tidewell.sources.tables import (
    read_table,
    stream_endpoint,
    stream_table,
    table_endpoint,
)
from tidewell.sources.topic import subscribe
from tidewell.storage.files import Location
from tidewell.storage.scratch import new_scratch_path
from tidewell.storage.store import ROWS, Store
from tidewell.streaming import events, messages
from tidewell.streaming.replay import replay_as_streams
from tidewell.streaming.replicas import replicate_stream


def topic_to_text_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: Endpoint | None = None,
) -> DataFrame:
    """Consume a topic, by default the one in `data_dir`, into text files and return their lines."""
    root = output or new_scratch_path(spark, "drained")
    stream = subscribe(spark, topic or stream_endpoint(data_dir, "topic_messages"))
    return messages.write_text_to_files(stream, f"{root}/text", f"{root}/checkpoint")


def received_messages_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: Endpoint | None = None,
) -> DataFrame:
    """Consume a topic into the catalog table `received_messages`, then query the table by name."""
    stream = subscribe(spark, topic or stream_endpoint(data_dir, "topic_messages"))
    messages.write_text_to_table(
        stream, output or new_scratch_path(spark, "received"), "received_messages"
    )
    return spark.sql("SELECT value FROM received_messages")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition of a topic dump for offset gaps, tombstones and out-of-order records."""
    return messages.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def stream_topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message exactly once across restarts, tagged with the run that consumed it.

    The first run reads the early messages, the second the rest, and a third finds no new data.
    """
    path = new_scratch_path(spark, "landed")
    messages_df = read_table(spark, data_dir, "topic_messages")
    streams = replay_as_streams(
        messages_df, f"{path}/inbox", (RUN_TIMES[0], None), "sent_at"
    )
    for run_no, topic in enumerate(streams, start=1):
        messages.ingest_messages(topic, path, run_no)
    return messages.ingest_messages(topic, path, run_no + 1)


def stream_topic_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate messages caused by retries and republished files."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return messages.deduplicate_messages(
        topic, output or new_scratch_path(spark, "distinct_messages")
    )


def stream_character_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each character's latest state from the topic into a typed table, and return it."""
    path = output or new_scratch_path(spark, messages.CHARACTER_STATES.name)
    messages.upsert_characters(stream_table(spark, data_dir, "topic_messages"), path)
    return read_rows(spark, messages.CHARACTER_STATES, path)


def stream_team_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count per team from the topic, instead of an hourly batch job."""
    path = output or new_scratch_path(spark, "team_totals")
    messages.count_teams(stream_table(spark, data_dir, "topic_messages"), path)
    return Store(spark, path)[ROWS].read()


def stream_replicate_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: Endpoint | None = None,
) -> DataFrame:
    """Replicate sessions, including late arrivals. Stale versions never overwrite newer ones."""
    path = output or new_scratch_path(spark, USER_SESSIONS.name)
    for sessions in _split_into_batches(spark, data_dir, "session_docs", source, path):
        replicate_stream(USER_SESSIONS, sessions, path)
    return read_rows(spark, USER_SESSIONS, path)


def stream_support_efficiency(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: Endpoint | None = None,
) -> DataFrame:
    """Incrementally maintain the support view, retracting updated tickets from their old groups."""
    path = output or new_scratch_path(spark, SUPPORT_TICKETS.name)
    for tickets in _split_into_batches(spark, data_dir, "ticket_docs", source, path):
        replicate_stream(SUPPORT_TICKETS, tickets, path, SUPPORT_EFFICIENCY)
    return read_incremental_view(SUPPORT_EFFICIENCY, Store(spark, path))


def stream_event_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: Endpoint | None = None,
) -> DataFrame:
    """Count events per type in sliding one-hour windows, quarantining very late events.

    If given, `source` must deliver rows in `stored_at` order, and is read without a staging copy.
    """
    path = output or new_scratch_path(spark, "event_windows")
    for stream in _split_into_batches(
        spark, data_dir, "event_docs", source, path, in_order=True
    ):
        events.count_in_windows(stream, path)
    return Store(spark, path)[ROWS].read()


def stream_address_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the event stream into visits per IP address."""
    path = output or new_scratch_path(spark, "address_visits")
    events.track_visits(stream_table(spark, data_dir, "event_docs"), path)
    return events.read_visits(spark, path)


def stream_login_purchase_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match purchases to logins from the same IP in the prior hour, using a stream-stream join."""
    path = output or new_scratch_path(spark, "login_purchases")
    return events.match_purchases(stream_table(spark, data_dir, "event_docs"), path)


def _split_into_batches(
    spark: SparkSession,
    data_dir: str,
    name: str,
    source: Endpoint | None,
    path: str,
    in_order: bool = False,
) -> Iterable[DataFrame]:
    """Return streams that deliver a table in several batches when consumed sequentially."""
    if source is None:
        location = Location(spark, table_endpoint(data_dir, name).path)
        if in_order or location.is_file():
            return replay_as_streams(read_table(spark, data_dir, name), f"{path}/inbox")
        source = stream_endpoint(
            data_dir, name, batch_bytes=location.size() // len(RUN_TIMES) + 1
        )
    return [source.read_stream(spark, TABLES[name])]
