"""Tests for mirroring to a relational database, using SQLite as the target."""

import json
import math
import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PythonException

from tests.builders import session
from tests.support import at, raw_table, collect_sorted_rows, uuid, write_tables
from tidewell.cli import main
from tidewell.plans.shop import PLANS, PRODUCT_PRICE_HISTORY, USER_SESSIONS
from tidewell.replication import targets
from tidewell.replication.jobs import relational_price_rows
from tidewell.replication.load import RUN, read_quarantine, read_rows, replicate
from tidewell.replication.relational import RelationalTable, mirror, upsert_statement
from tidewell.sources.schemas import NATIVE_NAMES
from tidewell.storage import store

VISITS = replace(USER_SESSIONS, columns=["session_id", "device", "pages_visited"])


@pytest.fixture
def target(tmp_path) -> RelationalTable:
    connect = partial(sqlite3.connect, tmp_path / "mirror.db", timeout=60)
    return RelationalTable(
        "visits", connect, placeholder="?", batch_size=2, connections=2
    )


@pytest.fixture
def folder(spark, tmp_path) -> targets.FolderTarget:
    return targets.FolderTarget(spark, str(tmp_path / "target"))


@pytest.fixture
def carry(spark, folder, path, monkeypatch):
    """Mirror sessions to the folder in batches of two and return each key's run and batch."""
    monkeypatch.setattr(targets, "PLANS", {"session_docs": USER_SESSIONS})
    monkeypatch.setattr(targets, "BATCH_SIZES", {"session_docs": 2})

    def mirror_sessions(*documents) -> list[tuple]:
        collections = {"session_docs": raw_table(spark, "session_docs", *documents)}
        targets.mirror_collections(collections, folder, path)
        return collect_sorted_rows(
            targets.read_mirrored(folder, path), "row_key", "run_no", "batch_no"
        )

    return mirror_sessions


def execute(target: RelationalTable, statement: str) -> list[tuple]:
    with closing(target.connect()) as connection, connection:
        return connection.execute(statement).fetchall()


def test_mirror_sends_each_load_once_and_recovers_from_failure(
    spark, path, tmp_path, target
):
    def load_and_mirror(*documents):
        replicate(VISITS, raw_table(spark, "session_docs", *documents), path)
        mirror(spark, VISITS, path, target, str(tmp_path / "progress"))

    with pytest.raises(PythonException, match="no such table"):
        load_and_mirror(*(session(i) for i in range(7)))
    execute(
        target, "CREATE TABLE visits (session_id PRIMARY KEY, device, pages_visited)"
    )
    load_and_mirror(session(7, "01-02"))
    execute(target, "UPDATE visits SET device = 'not sent again'")
    load_and_mirror(session(0, "01-03", pages_visited=["/é", None]))

    assert execute(target, "SELECT * FROM visits ORDER BY session_id") == [
        (uuid(0), "phone", '["/é",null]'),
        *((uuid(i), "not sent again", '["/","/cart"]') for i in range(1, 8)),
    ]


def test_price_changes_round_trip_through_json(spark, data_dir, path):
    encoded = collect_sorted_rows(
        relational_price_rows(spark, data_dir, path), "product_id", "price_changes"
    )
    stored = collect_sorted_rows(
        read_rows(spark, PRODUCT_PRICE_HISTORY, path), "product_id", "price_changes"
    )

    assert encoded
    for (_, text), (_, changes) in zip(encoded, stored, strict=True):
        decoded = [
            (item["date"], str(float(item["price"]))) for item in json.loads(text)
        ]
        assert decoded == [(time.isoformat(), str(price)) for time, price in changes]


def test_upsert_statement_maps_and_quotes_identifiers(target):
    renamed_target = replace(target, name="shop.t", renamed={"key": "k"})
    assert upsert_statement(renamed_target, ["key", 'a"b'], ["key"]) == (
        'INSERT INTO "shop"."t" ("k", "a""b") VALUES (?, ?)'
        ' ON CONFLICT ("k") DO UPDATE SET "a""b" = excluded."a""b"'
    )
    assert upsert_statement(target, ["k"], ["k"]).endswith("DO NOTHING")


def as_json_value(value):
    if isinstance(value, dict):
        return {
            NATIVE_NAMES.get(name, name): as_json_value(item)
            for name, item in value.items()
        }
    if isinstance(value, list):
        return list(map(as_json_value, value))
    if isinstance(value, float | Decimal):
        return float(value) if math.isfinite(value) else json.dumps(value)
    return value.isoformat() if isinstance(value, datetime) else value


def test_create_table_ddl_includes_constraints(spark):
    assert targets.TargetTable.of(spark, "review_docs").definition == (
        'CREATE TABLE IF NOT EXISTS "moderation_queue" ("review_id" UUID NOT NULL,'
        ' "user_id" UUID NOT NULL, "product_id" UUID NOT NULL, "review_text" TEXT NOT NULL,'
        ' "rating" INT NOT NULL CHECK ("rating" BETWEEN 1 AND 5),'
        ' "moderation_status" VARCHAR(20) NOT NULL, "flags" JSONB NOT NULL,'
        ' "submitted_at" TIMESTAMP NOT NULL, "last_modified" TIMESTAMP NOT NULL,'
        ' PRIMARY KEY ("review_id"))'
    )


def test_mirror_command_resends_failed_earlier_batch(spark, tmp_path, path, target):
    sessions = [session(1, "01-01"), session(2, "01-02")]
    data_dir = write_tables(tmp_path / "data", session_docs=sessions)
    config = tmp_path / "endpoints.toml"
    sources = "".join(f'{name}.path = "{data_dir}/{name}.parquet"\n' for name in PLANS)
    database = (
        f'[target]\nformat = "sqlite3"\noptions.database = "{tmp_path}/mirror.db"'
    )
    config.write_text(sources + database)

    def send_last_batch_then_fail(
        self, table, batches, send=targets.DatabaseTarget.send
    ):
        send(self, table, batches.filter("last_modified > '2025-01-01'"))
        raise RuntimeError("a made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(targets.DatabaseTarget, "send", send_last_batch_then_fail)
        main(["mirror", str(config), path])
    assert execute(target, "SELECT session_id FROM user_sessions") == [(uuid(2),)]
    assert main(["mirror", str(config), path]) == 0
    assert execute(target, "SELECT count(*) FROM user_sessions") == [(2,)]


def test_batches_exclude_invalid_and_duplicate_documents(spark, path, carry):
    null_key = session(8, session_id=None)
    null_timestamp = session(9, last_modified=None)
    assert carry() == []
    assert carry(null_key) == []

    documents = [
        null_key,
        null_timestamp,
        session(3),
        session(2),
        session(1, "01-02"),
    ] * 2
    expected = [(uuid(1), 3, 2), (uuid(2), 3, 1), (uuid(3), 3, 1)]
    assert carry(*documents) == expected
    assert carry(*documents) == expected
    assert collect_sorted_rows(
        read_quarantine(spark, f"{path}/user_sessions"), "reason", RUN
    ) == [
        ("last_modified:not_null", 3),
        ("session_id:not_null", 2),
    ]


def test_folder_high_water_mark_reflects_external_changes(spark, folder, carry):
    table = targets.TargetTable.of(spark, "session_docs")
    documents = [session(1, "01-01"), session(2, "03-09 02:30:00.25")]
    carry(*documents)
    older_df = folder.read(table).filter(f"session_id = '{uuid(1)}'")
    folder.send(table, older_df.selectExpr("*", "1 AS batch_no"))
    assert folder.high_water_mark(table) == at("03-09 02:30:00.25")

    target_store = store.Store(spark, f"{folder.path}/{table.name}")
    target_store.rewrite(store.ROWS, older_df)
    target_store.publish()
    assert folder.high_water_mark(table) == at("01-01")
    assert carry(*documents) == [(uuid(1), 1, 1), (uuid(2), 2, 1)]


def test_runs_are_fully_mirrored_after_compaction(carry, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    documents = [session(i, f"01-0{i}") for i in range(1, 5)]
    for run_no in range(1, 5):
        assert carry(*documents[:run_no]) == [
            (uuid(i), i, 1) for i in range(1, run_no + 1)
        ]
