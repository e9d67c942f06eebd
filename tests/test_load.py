"""Tests for single-table loads: high-water marks, quarantine, strict mode, recovery and repair."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import coalesce, col, lit

from tests.builders import event, price, session
from tests.support import (
    at,
    largest_partition_share,
    raw_table,
    collect_sorted_rows,
    uuid,
)
from tidewell.operators.frames import from_rows
from tidewell.plans.rules import convertible
from tidewell.plans.shop import EVENT_LOGS, PRODUCT_PRICE_HISTORY, USER_SESSIONS
from tidewell.plans.table import TablePlan
from tidewell.replication import reconcile
from tidewell.replication.load import (
    ConstraintViolationError,
    LoadReport,
    create_table,
    high_water_mark,
    read_quarantine,
    read_rows,
    read_run_log,
    replicate,
    stage,
)
from tidewell.replication.shaping import route_documents
from tidewell.storage.store import ROWS, Store


@pytest.fixture
def load(spark, path):
    """Return a function that replicates session documents into the test table."""

    def load_sessions(*documents, **options):
        source = raw_table(spark, "session_docs", *documents)
        return replicate(USER_SESSIONS, source, path, **options)

    return load_sessions


@pytest.fixture
def devices(spark, path):
    """Return a function that reads each session's device from the test table."""
    return lambda: dict(
        collect_sorted_rows(
            read_rows(spark, USER_SESSIONS, path), "session_id", "device"
        )
    )


def test_keeps_latest_version_with_doc_id_as_tiebreaker(load, devices):
    load(
        session(1, "01-02", device="newest", session_id=uuid(1).upper()),
        session(1, "01-01", device="older"),
        session(2, device="greater id", doc_id=-1),
        session(2, device="smaller id", doc_id=-2),
    )
    assert devices() == {uuid(1): "newest", uuid(2): "greater id"}


def test_loads_only_documents_strictly_above_high_water_mark(
    spark, path, load, devices
):
    first_doc = session(1, "03-09 02:30")
    load(first_doc)
    next_batch = [
        first_doc,
        session(2, "03-09 02:30"),
        session(3),
        session(4, "03-09 02:30:00.000001"),
    ]
    load(*next_batch)
    load(*next_batch)

    assert list(devices()) == [uuid(1), uuid(4)]
    assert high_water_mark(Store(spark, path)) == "2025-03-09 02:30:00.000001"
    assert collect_sorted_rows(read_run_log(spark, path), "run_no", "docs_read") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_lookback_loads_late_arrivals_and_ignores_stale_versions(load, devices):
    existing_doc = session(1, "01-10", device="new")
    load(existing_doc)
    report = load(
        existing_doc,
        session(1, "01-09", device="old"),
        session(2, "01-09"),
        session(3, "01-08"),
        session(4, "01-09", session_id=None),
        lookback=timedelta(days=2),
    )
    assert devices() == {uuid(1): "new", uuid(2): "phone"}
    assert (report.docs_read, report.rows_written, report.docs_rejected) == (4, 1, 1)


def test_invalid_documents_are_quarantined_intact_without_advancing_high_water_mark(
    spark, path, load, devices
):
    skipped_doc = session(2, "02-01", end_time=None, device=None)
    rejected_doc = session(1, "02-01", user_id="None", actions=None)
    report = load(session(1), skipped_doc, rejected_doc)

    assert report == LoadReport(
        "user_sessions", 1, 3, 1, docs_skipped=1, docs_rejected=1
    )
    assert list(devices()) == [uuid(1)]
    assert high_water_mark(Store(spark, path)) == "2025-01-01 00:00:00"
    quarantined = read_quarantine(spark, path).orderBy("outcome").collect()
    assert [
        (row.outcome, row.reason, row.document.asDict()) for row in quarantined
    ] == [
        ("rejected", "actions:not_null,user_id:uuid", rejected_doc),
        ("skipped", "end_time:not_null", skipped_doc),
    ]


def test_strict_load_allows_skips_but_fails_on_constraint_violations(
    spark, path, load, devices
):
    load(session(1), session(2, start_time=None), strict=True)
    with pytest.raises(
        ConstraintViolationError, match="1 documents break device:not_null"
    ):
        load(session(3, "01-02"), session(4, "01-02", device=None), strict=True)
    assert list(devices()) == [uuid(1)]
    assert Store(spark, path).unused_paths() == []

    load(session(3, "01-02"), session(4, "01-02"), strict=True)
    assert list(devices()) == [uuid(1), uuid(3), uuid(4)]


def test_compaction_preserves_rows_and_run_log(spark, path, load, devices):
    load(session(1), session(2))
    load(session(1, "01-02", device="tablet"))
    store = Store(spark, path)
    store.compact(ROWS)
    store.publish()

    assert devices() == {uuid(1): "tablet", uuid(2): "phone"}
    assert collect_sorted_rows(read_run_log(spark, path), "run_no", "rows_written") == [
        (1, 2),
        (2, 1),
    ]


def test_table_loaded_in_order_rejects_out_of_order_loads(spark, path, load):
    load(session(1, "01-02"))
    older_df = raw_table(spark, "session_docs", session(1, "01-01"))
    with pytest.raises(ValueError, match="in order"):
        stage(USER_SESSIONS, older_df, Store(spark, path), in_order=False)


def test_create_table_preserves_existing_rows(spark, path, load, devices):
    create_table(USER_SESSIONS, raw_table(spark, "session_docs"), path)
    assert devices() == {}
    load(session(1))
    create_table(USER_SESSIONS, raw_table(spark, "session_docs"), path)
    assert list(devices()) == [uuid(1)]


def test_prices_are_rounded_half_away_from_zero_or_rejected(spark, path):
    values = [
        1.005,
        -1.005,
        2.675,
        99999999.994,
        99999999.995,
        float("nan"),
        float("inf"),
    ]
    documents = [price(i, current_price=value) for i, value in enumerate(values)]
    report = replicate(
        PRODUCT_PRICE_HISTORY, raw_table(spark, "price_docs", *documents), path
    )

    loaded = collect_sorted_rows(
        read_rows(spark, PRODUCT_PRICE_HISTORY, path), "current_price"
    )
    assert loaded == [
        (Decimal(text),) for text in ("-1.01", "1.01", "2.68", "99999999.99")
    ]
    assert report.docs_rejected == 3


def test_plan_supports_custom_version_column_and_validates_before_transform(
    spark, path
):
    plan = TablePlan(
        name="stock",
        columns=["item", "units"],
        keys=["item"],
        transform=lambda: {"units": col("text").cast("int")},
        shape_rules=[convertible("text", "number", lambda text: text.try_cast("int"))],
        version=["sequence"],
    )
    changes = [("a", "1", 8), ("b", "2", 9), ("a", "3", 10), ("b", "many", 11)]
    for source_rows in (changes[:2], changes):
        replicate(
            plan,
            from_rows(spark, source_rows, "item STRING, text STRING, sequence INT"),
            path,
        )
    assert collect_sorted_rows(read_rows(spark, plan, path)) == [("a", 3), ("b", 2)]


def test_plan_keys_must_be_subset_of_columns():
    with pytest.raises(ValueError, match="keys"):
        TablePlan(name="stock", columns=["units"], keys=["item"])


def test_task_retries_do_not_affect_rows_or_metrics(spark, path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up executor failure")

    documents = raw_table(spark, "session_docs", *(session(i % 30) for i in range(40)))
    flaky_df = documents.coalesce(2).mapInArrow(
        fail_at_end_of_first_attempt, documents.schema
    )
    assert replicate(USER_SESSIONS, flaky_df, path) == LoadReport(
        "user_sessions", 1, 40, 30
    )
    assert read_rows(spark, USER_SESSIONS, path).count() == 30


def test_null_keys_do_not_cause_partition_skew(wide_spark):
    null_key_docs = [session(i, session_id=None) for i in range(2000)]
    routed = route_documents(
        USER_SESSIONS, raw_table(wide_spark, "session_docs", *null_key_docs)
    )
    assert largest_partition_share(routed) < 0.25


def test_repair_backfills_documents_below_high_water_mark(spark, path, load, devices):
    loaded_docs = [session(1, "01-10"), session(2, "01-01")]
    load(*loaded_docs)
    late_docs = [session(2, "01-02", device="tablet"), session(3)]
    source = raw_table(spark, "session_docs", *loaded_docs, *late_docs)

    discrepancies = reconcile.repair(USER_SESSIONS, source, path)
    assert collect_sorted_rows(
        discrepancies, "session_id", "problem", "changed_columns"
    ) == [
        (uuid(2), "stale", "device,last_modified"),
        (uuid(3), "missing", None),
    ]
    assert devices() == {uuid(1): "phone", uuid(2): "tablet", uuid(3): "phone"}
    assert high_water_mark(Store(spark, path)) == str(at("01-10"))


def test_reload_quarantine_loads_fixed_documents_without_overwriting_newer_rows(
    spark, path, load, devices
):
    def fill_missing_device(df):
        return df.withColumn("device", coalesce("device", lit("unknown")))

    fixable_docs = [session(1, device=None), session(2, device=None)]
    load(session(1, "01-02"), *fixable_docs, session(3, user_id=""))
    reconcile.reload_quarantine(spark, USER_SESSIONS, path, fill_missing_device)

    assert devices() == {uuid(1): "phone", uuid(2): "unknown"}
    assert collect_sorted_rows(read_quarantine(spark, path), "document.session_id") == [
        (uuid(3),)
    ]


def test_loads_valid_json_with_deep_nesting_long_numbers_or_long_keys(spark, path):
    nested = '{"a": [-1.5e3, "\\n", true, {}], "b":' * 1500 + "null" + "}" * 1500
    valid = [nested, f'{{"n": {"7" * 5000}}}', f'{{"{"é" * 60_000}": []}}']
    # Synthetic malformed JSON.
    malformed = [
        nested[:-1],
        nested + "}",
        nested.replace("true", "True"),
        "0" + "7" * 5000,
    ]
    events = [
        event(i, "01-01", details=text) for i, text in enumerate(valid + malformed)
    ]
    replicate(EVENT_LOGS, raw_table(spark, "event_docs", *events), path)
    assert {row.details for row in read_rows(spark, EVENT_LOGS, path).collect()} == set(
        valid
    )


def test_invalid_document_above_high_water_mark_is_quarantined_once(spark, path, load):
    documents = [session(1), session(2, "02-01", device=None)]
    for _ in range(3):
        load(*documents)
    assert collect_sorted_rows(
        read_quarantine(spark, path), "reason", "written_in_run"
    ) == [("device:not_null", 1)]


def test_retried_strict_load_fails_without_writing_backlog(load, monkeypatch):
    backlog = [session(1), session(2, device=None), session(3, end_time=None)]
    for _ in range(2):
        with pytest.raises(
            ConstraintViolationError, match="1 documents break device:not_null$"
        ):
            load(*backlog, strict=True)
        monkeypatch.delattr(Store, "append_routed", raising=False)
