"""Tests that jobs return the same rows from source files as from the raw line tables."""

from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, run_sql
from tidewell.characters import jobs as characters
from tidewell.characters import snapshot
from tidewell.dumps.jobs import dump_ingest_collections
from tidewell.sources.schemas import CHARACTER_FIELDS


def write_lines(directory: Path, data_dir: str, sql: str) -> str:
    lines_by_file = defaultdict(list)
    for name, line in zip(
        *run_sql(data_dir, f"{sql} ORDER BY line_id").to_pydict().values()
    ):
        lines_by_file[name].append(line + "\n")
    for name, lines in lines_by_file.items():
        (directory / name).write_text("".join(lines), encoding="utf-8")
    return str(directory)


@pytest.mark.parametrize(
    "job", [characters.team_counts_table, characters.character_topic_publish]
)
def test_preserves_all_records_from_malformed_headerless_files(
    spark, sample_dir, tmp_path, job
):
    query = "SELECT 'all.csv', line_text FROM character_lines WHERE line_no > 1"
    actual = collect_sorted_rows(
        job(spark, "unused", files=write_lines(tmp_path, sample_dir, query))
    )
    assert actual == collect_sorted_rows(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [characters.character_csv_import, characters.character_delivery_merge]
)
def test_imports_delivery_from_csv_files(spark, sample_dir, tmp_path, job):
    file_name_expr = "printf('%09d.csv', min(line_id) OVER (PARTITION BY file_name))"
    input_dir = write_lines(
        tmp_path, sample_dir, f"SELECT {file_name_expr}, line_text FROM character_lines"
    )
    assert collect_sorted_rows(
        job(spark, sample_dir, files=input_dir)
    ) == collect_sorted_rows(job(spark, sample_dir))


def test_ingests_export_from_json_files(spark, sample_dir, tmp_path):
    query = "SELECT collection_name || '.json', line_text FROM dump_lines"
    input_dir = write_lines(tmp_path, sample_dir, query)
    actual_df = dump_ingest_collections(spark, "unused", files=input_dir)
    expected_df = dump_ingest_collections(spark, sample_dir)
    assert collect_sorted_rows(actual_df.drop("first_line_id")) == collect_sorted_rows(
        expected_df.drop("first_line_id")
    )


def test_unterminated_quote_does_not_consume_next_line(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "dirty.csv").write_text('1,,"cut off\n2,,"whole"\r\n  \n3\n')
    records_df = snapshot.read_records(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "id", "Name") == [
        ("1", "cut off"),
        ("2", "whole"),
        ("3", None),
    ]


def test_team_counts_previews_schema_and_five_records(spark, sample_dir):
    previews = []
    characters.team_counts_table(spark, sample_dir, report=previews.append)
    (preview,) = previews
    assert preview.schema.names == list(CHARACTER_FIELDS) and len(preview.records) == 5
    assert "Teams: string" in str(preview)
