"""End-to-end CLI tests that run pipelines as a scheduler would. All file contents are synthetic."""

import json
from pathlib import Path

import pytest

from tests.builders import session
from tests.support import collect_sorted_rows, uuid, write_tables
from tidewell.cli import main
from tidewell.replication.load import read_quarantine
from tidewell.sources.schemas import CHARACTER_FIELDS, COLLECTIONS
from tidewell.storage.store import Store

pytestmark = pytest.mark.usefixtures("spark")


def tidewell(*args) -> int:
    return main([str(arg) for arg in args])


def write_files(directory: Path, files: dict[str, list[str]]) -> Path:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text("\n".join(lines), encoding="utf-8")
    return directory


def test_csv_to_table_to_snapshot_to_topic_pipeline(spark, tmp_path):
    header = ",".join(CHARACTER_FIELDS)
    csv_files = {
        "1.csv": [
            header,
            "1,,Old,,,,,,,,",
            '2,,"Ünï ""Q""",,,,,,"A,B",7.5,',
            '3,,"cut off',
        ],
        "2.csv": [header, "1,,New,,,,,,,,", "", "x,,,,,,,,,,", "4,too,short"],
    }
    input_dir = write_files(tmp_path / "delivery", csv_files)
    table_path = tmp_path / "table"
    snapshot_path = tmp_path / "snapshots/2025/04/01"
    config = tmp_path / "endpoints.toml"
    config.write_text(f'[topic]\npath = "{tmp_path}/topic"')

    for _ in range(2):
        assert tidewell("import-csv", input_dir, table_path) == 0
        assert tidewell("compact", table_path) == 0
        assert (
            tidewell(
                "export-snapshot", table_path, tmp_path / "snapshots", "2025-04-01"
            )
            == 0
        )
        assert (
            tidewell(
                "count-teams", snapshot_path, tmp_path / "counts", "--name", "by_team"
            )
            == 0
        )
    assert tidewell("publish", snapshot_path, config) == 0
    assert tidewell("drain", config, tmp_path / "text", tmp_path / "checkpoint") == 0

    assert len(Store(spark, str(table_path))["rows"].folders) == 1
    assert collect_sorted_rows(spark.table("by_team")) == [(None, 1), ("A,B", 1)]
    assert spark.catalog.getTable("by_team").tableType == "EXTERNAL"
    assert collect_sorted_rows(spark.read.text(str(tmp_path / "text"))) == [
        ('{"id":"1","Name":"New"}',),
        ('{"id":"2","Name":"Ünï \\"Q\\"","Teams":"A,B","Weight":"7.5"}',),
    ]
    rejected = (
        read_quarantine(spark, str(table_path)).select("document.*", "reason").collect()
    )
    assert sorted(
        (Path(row.file_name).name, row.line_no, row.reason) for row in rejected
    ) == [
        ("1.csv", 4, "line_text:quoting,line_text:field_count"),
        ("2.csv", 4, "id:number"),
        ("2.csv", 5, "line_text:field_count"),
    ]


def test_restored_export_can_be_queried(spark, tmp_path, path):
    def make_export_line(session_no: int, minute: int, **overrides) -> str:
        timestamp = {"$date": f"2025-01-01T10:0{minute}:00Z"}
        document = session(session_no) | {
            "start_time": {"$date": "2025-01-01T10:00:00Z"},
            "stored_at": 0,
        }
        return json.dumps(
            document | {"end_time": timestamp, "last_modified": timestamp} | overrides
        )

    files = {
        "UserSessions.json": [
            make_export_line(1, 3),
            make_export_line(2, 1, end_time="noon"),
            "{",
        ],
        "UserSessions-2.json": [
            make_export_line(1, 2),
            make_export_line(3, 1),
            make_export_line(4, 1, device=None),
        ],
        "EventLogs.json": ["{}"],
    }
    database_path = tmp_path / "database"
    assert (
        tidewell("restore", write_files(tmp_path / "export", files), database_path) == 0
    )
    assert (
        tidewell("sql", database_path, "SELECT * FROM user_activity", "--save", path)
        == 0
    )

    assert collect_sorted_rows(spark.read.parquet(path)) == [(uuid(1), 2, 120.0, 4)]
    quarantine_df = Store(spark, f"{database_path}/staging")["quarantine"].read()
    assert collect_sorted_rows(quarantine_df, "outcome", "line_text") == [
        ("bad_date", files["UserSessions.json"][1]),
        ("malformed", "{"),
        ("missing_field", "{}"),
    ]


def test_failed_cycle_returns_nonzero_exit_code(tmp_path, path, capsys):
    data_dir = write_tables(
        tmp_path / "data", session_docs=[session(1, user_id="None")]
    )
    config = tmp_path / "endpoints.toml"
    config.write_text(
        "".join(f'{c}.path = "{data_dir}/{c}.parquet"\n' for c in COLLECTIONS)
    )

    assert tidewell("cycle", config, path) == 1
    assert "views: blocked" in capsys.readouterr().out
    assert tidewell("cycle", config, path, "--lenient", "--lookback-hours", 72) == 0
    assert "views: done" in capsys.readouterr().out

    assert (
        tidewell("cycle", config, path, "--lenient")
        == tidewell("compact", f"{path}/views")
        == 0
    )
    assert capsys.readouterr().out.count(f"{path}/views/data/") == 2


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, path, capsys):
    data_dir = write_tables(tmp_path / "data", session_docs=[session(1)])
    assert tidewell("jobs") == 0
    assert "user_activity " in capsys.readouterr().out

    assert tidewell("run", "user_activity", data_dir, "--output", path) == 0
    assert collect_sorted_rows(Store(spark, path)["user_activity"].read()) == [
        (uuid(1), 1, 60.0, 2)
    ]
    assert tidewell("run", "no_such_job", data_dir) == 1
    assert tidewell("run", "collection_counts", data_dir, "--output", path) == 1
