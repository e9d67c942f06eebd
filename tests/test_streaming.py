"""Tests for streaming queries restarted between batches, with late and duplicate records."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import event, message, session, ticket
from tests.support import arrow_table, at, collect_sorted_rows, uuid
from tidewell.plans.shop import SUPPORT_TICKETS
from tidewell.plans.views import SUPPORT_EFFICIENCY
from tidewell.replication.load import read_quarantine, read_rows
from tidewell.replication.views import read_incremental_view
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import TABLES
from tidewell.storage.store import ROWS, Store
from tidewell.streaming import events, jobs, messages, sinks
from tidewell.streaming.replicas import replicate_stream


@pytest.fixture
def arrive(spark, tmp_path):
    """Write rows to a new file in the input directory and return a stream over that directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_batch(table: str, *rows):
        if rows:
            pq.write_table(
                arrow_table(table, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}",
            )
        return Endpoint(str(input_dir)).read_stream(spark, TABLES[table])

    return add_batch


def test_file_sink_resumes_from_checkpoint_and_is_queryable(
    spark, arrive, path, tmp_path
):
    checkpoint = str(tmp_path / "checkpoint")
    # The invalid UTF-8 byte is synthetic test data.
    second_batch = [message(2, b"\xff"), message(3, b"")]
    for batch in ([message(0, b"a\r\nb"), message(1, None)], second_batch, []):
        lines = messages.write_text_to_files(
            arrive("topic_messages", *batch), path, checkpoint
        )

    assert collect_sorted_rows(lines) == [("",), ("a",), ("b",), ("\ufffd",)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT value FROM text.`{path}`")
    ) == collect_sorted_rows(lines)


def test_new_file_sink_rejects_non_empty_directory(arrive, path, tmp_path):
    Path(path).mkdir()
    Path(path, "earlier.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        messages.write_text_to_files(
            arrive("topic_messages"), path, str(tmp_path / "checkpoint")
        )


def test_job_resumes_after_new_source_file_is_added(spark, tmp_path, path):
    table_dir = tmp_path / "topic_messages.parquet"
    table_dir.mkdir()
    for offset in range(2):
        batch = arrow_table("topic_messages", [message(offset, {"Teams": "A"})])
        pq.write_table(batch, table_dir / f"part-{offset}.parquet")
        counts = jobs.stream_team_counts(spark, str(tmp_path), path)
        assert collect_sorted_rows(counts, "teams", "count") == [("A", offset + 1)]


def test_dedup_removes_repeated_and_late_duplicates(arrive, path):
    duplicates = [message(offset, b"same") for offset in range(500)]
    messages.deduplicate_messages(arrive("topic_messages", *duplicates), path)
    second_batch = [
        message(500, b"same", "12-31"),
        message(501, b"Same"),
        message(502, None),
    ]
    deduped_df = messages.deduplicate_messages(
        arrive("topic_messages", *second_batch), path
    )

    assert collect_sorted_rows(
        deduped_df.select("value", deduped_df.msg_offset < 500)
    ) == [("Same", False), ("same", True)]


def test_character_upsert_ignores_stale_updates_and_quarantines_bad_messages(
    spark, arrive, path
):
    first_batch = [
        message(0, {"id": "1", "Name": "new", "Weight": "heavy"}, "01-05"),
        message(1, b"[]"),
    ]
    second_batch = [
        message(2, {"id": "1", "Name": "old"}),
        message(3, {"id": 2}),
        message(4, None),
    ]
    for batch in (first_batch, second_batch):
        messages.upsert_characters(arrive("topic_messages", *batch), path)

    states = read_rows(spark, messages.CHARACTER_STATES, path)
    assert collect_sorted_rows(states, "id", "character_name", "weight") == [
        (1, "new", None)
    ]
    dead_letters = read_quarantine(spark, path).select("document.*")
    assert collect_sorted_rows(dead_letters, "msg_offset", "value") == [
        (1, "[]"),
        (3, '{"id": 2}'),
    ]


@pytest.mark.parametrize("crash", ["before publishing", "after publishing"])
def test_failed_batch_is_applied_exactly_once(spark, arrive, path, monkeypatch, crash):
    def replicate_tickets(*tickets):
        replicate_stream(
            SUPPORT_TICKETS, arrive("ticket_docs", *tickets), path, SUPPORT_EFFICIENCY
        )

    def crashing_publish(store, publish=Store.publish):
        if crash == "after publishing":
            publish(store)
        raise RuntimeError("a made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", crashing_publish)
        replicate_tickets(ticket(1), ticket(2), ticket(3, status=None))
    replicate_tickets(ticket(1, "01-02", status="closed"))

    view = read_incremental_view(SUPPORT_EFFICIENCY, Store(spark, path))
    assert collect_sorted_rows(view, "status", "ticket_count") == [
        ("closed", 1),
        ("open", 1),
    ]
    assert read_quarantine(spark, path).count() == 1


def test_running_counts_recover_from_crash_after_publish(
    spark, arrive, path, monkeypatch
):
    def crashing_publish(store, publish=Store.publish):
        publish(store)
        if "batch_no" in store.state:
            raise RuntimeError("a made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", crashing_publish)
        messages.count_teams(
            arrive("topic_messages", message(0, {"Teams": "A"}, "01-09")), path
        )
    messages.count_teams(
        arrive("topic_messages", message(1, {"Teams": "A"}), message(2, {})), path
    )

    expected = [(None, 1, at("01-01")), ("A", 2, at("01-09"))]
    assert collect_sorted_rows(Store(spark, path)[ROWS].read()) == expected
    assert not any(spark.conf.get(setting, None) for setting in sinks.STREAM_DEFAULTS)


def test_watermark_keeps_events_within_allowed_lateness(spark, arrive, path):
    arrival = {"stored_at": at("01-02")}
    future_event = event(1, "01-03", **arrival)
    late_event = event(2, "01-01", **arrival)
    too_late_event = event(3, "01-01", stored_at=at("01-02 00:00:01"))
    for batch in (
        [future_event],
        [event(1, "01-03", **arrival)],
        [late_event, too_late_event],
    ):
        events.count_in_windows(arrive("event_docs", *batch), path)

    assert (
        collect_sorted_rows(Store(spark, path)[ROWS].read(), "event_count")
        == [(1,)] * 8
    )
    assert collect_sorted_rows(spark.read.parquet(f"{path}/set_aside"), "event_id") == [
        (uuid(3),)
    ]


def test_late_event_merges_two_visits(spark, arrive, path):
    first_batch = [
        event(1, "01-01 10:00"),
        event(2, "01-01 11:00"),
        event(3, "01-01 11:30:01"),
    ]
    events.track_visits(arrive("event_docs", *first_batch), path)
    assert events.read_visits(spark, path).count() == 3

    late_event = event(4, "01-01 10:30", "purchase", stored_at=at("03-01"))
    events.track_visits(arrive("event_docs", late_event, event(1, "01-01 10:00")), path)
    assert collect_sorted_rows(events.read_visits(spark, path)) == [
        ("a", at("01-01 10:00"), at("01-01 11:00"), 3, 1),
        ("a", at("01-01 11:30:01"), at("01-01 11:30:01"), 1, 0),
    ]


def test_late_login_is_matched_once(arrive, path):
    first_batch = [event(1, "01-01 12:00", "purchase"), event(2, "03-01", "login")]
    assert events.match_purchases(arrive("event_docs", *first_batch), path).isEmpty()

    login_times = {
        3: "01-01 10:59:59",
        4: "01-01 11:00",
        5: "01-01 12:00",
        6: "01-01 12:00:01",
    }
    logins = [event(i, time, "login") for i, time in login_times.items()]
    other_events = [
        event(1, "01-01 12:00", "purchase"),
        event(7, "01-01 11:30", "login", ip="b"),
    ]
    pairs = events.match_purchases(arrive("event_docs", *logins, *other_events), path)
    assert collect_sorted_rows(pairs, "purchase_id", "login_id") == [
        (uuid(1), uuid(4)),
        (uuid(1), uuid(5)),
    ]


def test_only_events_beyond_max_delay_are_dropped(spark, arrive, tmp_path):
    visits_path = str(tmp_path / "visits")
    matches_path = str(tmp_path / "matches")
    purchases = [
        event(1, "01-01 12:00", "purchase"),
        event(2, "01-09 12:00", "purchase"),
    ]
    logins = [event(3, "01-01 11:50", "login"), event(4, "01-09 11:50", "login")]
    for batch in (purchases, [event(5, "01-09 12:10", "purchase")], logins):
        stream = arrive("event_docs", *batch, event(6, "01-09 12:00", "login", ip="b"))
        events.track_visits(stream, visits_path, max_delay=timedelta(days=1))
        pairs = events.match_purchases(
            stream, matches_path, max_delay=timedelta(days=1)
        )

    event_counts = collect_sorted_rows(
        events.read_visits(spark, visits_path), "ip", "event_count"
    )
    assert event_counts == [("a", 1), ("a", 3), ("b", 1)]
    assert collect_sorted_rows(pairs, "purchase_id", "login_id") == [
        (uuid(2), uuid(4)),
        (uuid(5), uuid(4)),
    ]


@pytest.mark.parametrize(
    "job, table, make_row",
    [
        (jobs.stream_replicate_sessions, "session_docs", session),
        (
            jobs.stream_support_efficiency,
            "ticket_docs",
            lambda i: ticket(i, status=str(i)),
        ),
        (jobs.stream_event_windows, "event_docs", lambda i: event(i, f"01-0{i}")),
    ],
)
def test_second_run_reads_only_new_source_files(
    spark, tmp_path, path, job, table, make_row
):
    table_dir = tmp_path / f"{table}.parquet"
    row_counts = []
    table_dir.mkdir()
    source = Endpoint(str(table_dir)) if table == "event_docs" else None
    for i in (1, 2):
        pq.write_table(arrow_table(table, [make_row(i)]), table_dir / f"{i}.parquet")
        row_counts.append(job(spark, str(tmp_path), path, source).count())
        # Deliberately corrupt the file so that reading it again would fail.
        (table_dir / f"{i}.parquet").write_text("damaged")
    assert row_counts[1] == 2 * row_counts[0] > 0
    assert not Path(path, "inbox").exists()


def test_skewed_join_key_is_spread_across_tasks(arrive, path):
    purchases = [event(i, "01-01 12:30", "purchase") for i in range(100)]
    logins = [event(i, "01-01 12:10", "login") for i in range(100, 103)]
    pairs = events.match_purchases(arrive("event_docs", *purchases, *logins), path)
    assert pairs.count() == pairs.distinct().count() == 300
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(path).glob("rows/*.parquet")
    ]
    assert max(row_counts) < 180


def test_table_sink_is_queryable_by_name_after_each_batch(
    spark, arrive, path, tmp_path
):
    messages.write_text_to_table(
        arrive("topic_messages"), str(tmp_path / "elsewhere"), "inbound"
    )
    expected = []
    for batch in ([b"a\nb", None], [b"a\nb", b""], []):
        messages.write_text_to_table(
            arrive("topic_messages", *(message(0, value) for value in batch)),
            path,
            "inbound",
        )
        expected += [(value.decode(),) for value in batch if value is not None]
        assert collect_sorted_rows(spark.sql("SELECT value FROM inbound")) == sorted(
            expected
        )
