"""Tests for erasing dormant users from tables, quarantines, views and their data files."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import session, ticket
from tests.support import at, raw_table, collect_sorted_rows, uuid, write_tables
from tidewell.plans.shop import PLANS, USER_SESSIONS
from tidewell.replication import jobs, reconcile
from tidewell.replication.cycle import Database, run_cycle
from tidewell.replication.erasure import erase_dormant_users
from tidewell.replication.load import read_quarantine, replicate
from tidewell.sources.tables import read_collections
from tidewell.storage.store import Store

DORMANT = uuid(101)
ACTIVE = uuid(102)
TIMELESS = uuid(103)


def find_files_containing_user(user_id: str, directory: str) -> list[str]:
    files = Path(directory).rglob("part-*.parquet")
    contents = {
        str(file): str(pq.ParquetFile(file).read().to_pylist()) for file in files
    }
    return [file for file, content in contents.items() if user_id in content.lower()]


def test_dormant_user_is_erased_from_all_files_and_not_reloaded(spark, tmp_path, path):
    sessions = [
        session(1, "02-28 23:59:59", user_id=DORMANT.upper()),
        session(2, user_id=DORMANT, last_modified=None),
        session(3, "01-01", user_id=ACTIVE),
        session(3, "01-02", user_id=DORMANT),
        session(4, user_id=DORMANT, session_id=None),
        session(5, user_id=ACTIVE),
        session(6, user_id=TIMELESS, last_modified=None),
        session(7, user_id=None),
    ]
    tickets = [ticket(8, "03-01", user_id=ACTIVE), ticket(9, user_id=DORMANT)]
    data_dir = write_tables(
        tmp_path / "data", session_docs=sessions, ticket_docs=tickets
    )

    for _ in range(2):
        remaining_df = jobs.dormant_user_erasure(spark, data_dir, path)
        assert collect_sorted_rows(remaining_df, "row_key") == [
            (uuid(i),) for i in (5, 6, 7, 8)
        ]
        assert not find_files_containing_user(DORMANT, path)
    views = Database(spark, path).views()
    assert collect_sorted_rows(views["user_activity"].read(), "user_id") == [
        (None,),
        (ACTIVE,),
        (TIMELESS,),
    ]
    assert collect_sorted_rows(views["support_efficiency"].read(), "ticket_count") == [
        (1,)
    ]


def test_erasure_reports_stale_files_and_accepts_returning_user(spark, tmp_path, path):
    sessions = [
        session(1, user_id=DORMANT),
        session(2, "02-01", user_id=DORMANT, device=None),
    ]
    collections = read_collections(
        spark, write_tables(tmp_path / "data", session_docs=sessions)
    )
    database = Database(spark, path)
    run_cycle(collections, database, strict=False)
    plans = [plan for plan in PLANS.values() if "user_id" in plan.columns]
    tables = {plan.name: Store(spark, database.table_path(plan)) for plan in plans}

    stale_paths = tuple(erase_dormant_users(tables, database.views(), at("03-01")))
    assert {
        file.startswith(stale_paths)
        for file in find_files_containing_user(DORMANT, path)
    } == {True}

    table_path = database.table_path(USER_SESSIONS)
    source_df = raw_table(
        spark, "session_docs", *sessions, session(3, "03-01", user_id=DORMANT)
    )
    replicate(USER_SESSIONS, source_df, table_path)
    assert reconcile.repair(USER_SESSIONS, source_df, table_path).isEmpty()
    assert collect_sorted_rows(database.table(USER_SESSIONS), "session_id") == [
        (uuid(3),)
    ]
    assert read_quarantine(spark, table_path).isEmpty()
