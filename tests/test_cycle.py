"""Tests for the replication cycle across all tables and for downstream view refreshes."""

import pytest

from tests.builders import event, price, session, ticket
from tests.support import at, raw_table, collect_sorted_rows, uuid
from tidewell.plans.shop import SUPPORT_TICKETS
from tidewell.plans.views import SUPPORT_EFFICIENCY
from tidewell.replication import views
from tidewell.replication.changes import export_changes
from tidewell.replication.cycle import Database, run_cycle
from tidewell.replication.load import replicate, stage_changes
from tidewell.sources.schemas import COLLECTIONS
from tidewell.storage.store import Store


def make_collection_dfs(spark, **documents):
    return {
        name: raw_table(spark, name, *documents.get(name, [])) for name in COLLECTIONS
    }


def non_empty_table_counts(database: Database) -> dict[str, int]:
    return {
        name: row_count
        for name, row_count in database.row_counts().collect()
        if row_count
    }


def test_constraint_violation_blocks_downstream_steps_until_fixed(spark, path):
    database = Database(spark, path)
    valid_docs = {
        "session_docs": [session(1), session(2)],
        "event_docs": [event(1, "01-01")],
        "ticket_docs": [ticket(1)],
    }

    steps = run_cycle(
        make_collection_dfs(
            spark, price_docs=[price(1, currency="EURO")], **valid_docs
        ),
        database,
    )
    assert [step.outcome for step in steps] == ["done", "failed", *["blocked"] * 6]
    assert "currency:length" in steps[1].error
    assert non_empty_table_counts(database) == {"user_sessions": 2}

    steps = run_cycle(
        make_collection_dfs(spark, price_docs=[price(1)], **valid_docs), database
    )
    assert [step.outcome for step in steps] == ["done"] * 8
    assert non_empty_table_counts(database) == {
        "user_sessions": 2,
        "product_price_history": 1,
        "event_logs": 1,
        "support_tickets": 1,
        "user_activity": 1,
        "support_efficiency": 1,
    }
    database.register()
    assert collect_sorted_rows(spark.sql("SELECT * FROM user_activity")) == [
        (uuid(1), 2, 60.0, 4)
    ]


def test_incremental_view_matches_full_refresh_after_missed_load(spark, path):
    def load_and_refresh(*documents):
        store = Store(spark, path)
        staged = stage_changes(
            SUPPORT_TICKETS, raw_table(spark, "ticket_docs", *documents), store
        )
        changes_df = views.refresh_incrementally(SUPPORT_EFFICIENCY, store, staged)
        store.publish()
        published_store = Store(spark, path)
        expected = collect_sorted_rows(
            views.from_table(SUPPORT_EFFICIENCY, published_store)
        )
        assert (
            collect_sorted_rows(
                views.read_incremental_view(SUPPORT_EFFICIENCY, published_store)
            )
            == expected
        )
        return collect_sorted_rows(changes_df, "status", "change_kind", "ticket_count")

    first_load_changes = load_and_refresh(ticket(1), ticket(2, status="pending"))
    assert first_load_changes == [("open", "insert", 1), ("pending", "insert", 1)]

    missed_load_df = raw_table(
        spark, "ticket_docs", ticket(2, "01-02", status="closed")
    )
    replicate(SUPPORT_TICKETS, missed_load_df, path)
    third_load_changes = load_and_refresh(ticket(1, "01-03", status="closed"))
    assert third_load_changes == [("closed", "update", 2), ("open", "delete", 0)]


def test_export_changes_writes_full_documents_without_doc_id(spark, path):
    documents = [session(i, f"01-0{6 - i}") for i in range(1, 6)]
    export_changes(raw_table(spark, "session_docs", *documents), at("01-02"), path, 2)

    exported_df = Store(spark, path)["2025-01-02T00:00:00"].read()
    assert exported_df.columns == [
        "apply_no",
        "batch_no",
        *COLLECTIONS["session_docs"],
        "stored_at",
    ]
    expected = [(1, 1, uuid(3)), (2, 1, uuid(2)), (3, 2, uuid(1))]
    assert (
        collect_sorted_rows(exported_df, "apply_no", "batch_no", "session_id")
        == expected
    )


def test_export_changes_rejects_zero_batch_size(spark, path):
    with pytest.raises(ValueError, match="batch_size"):
        export_changes(raw_table(spark, "session_docs"), at("01-01"), path, 0)
