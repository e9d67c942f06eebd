"""Character catalogue jobs that run against a data directory.

When `files` is given, a job reads those CSV files instead of the `character_lines` table.
"""

import sys
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidewell.characters import charts, delivery, snapshot, teams
from tidewell.replication.load import read_rows
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import CHARACTER, CHARACTER_FIELDS
from tidewell.sources.tables import read_table
from tidewell.sources.text_files import read_lines
from tidewell.sources.topic import decode, read_messages, subscribe
from tidewell.storage.scratch import new_scratch_path
from tidewell.streaming.messages import write_text_to_files

SNAPSHOT_DAY = date(2025, 4, 1)


def character_csv_import(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Bulk-load a CSV delivery into the typed, keyed character table, and return the table."""
    path = output or new_scratch_path(spark, "characters")
    delivery.load(_read_delivery_lines(spark, data_dir, files), path)
    return read_rows(spark, delivery.CHARACTERS, path)


def character_delivery_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Merge a CSV delivery into the existing catalogue and return each character's merge action."""
    path = output or new_scratch_path(spark, "characters")
    delivery.initialize_table(read_table(spark, data_dir, "character_rows"), path)
    return delivery.merge(_read_delivery_lines(spark, data_dir, files), path).select(
        "id", "merge_action", "changed_fields", "character_name", "teams", "weight"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema, showing where malformed values widen numbers to strings."""
    return delivery.infer_types(read_table(spark, data_dir, "character_lines"))


def character_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export the full catalogue to a dated directory of CSV files and read it back."""
    return snapshot.read_typed(spark, _export_catalogue(spark, data_dir, output, day))


def character_snapshot_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a catalogue snapshot and read it back with schema inference."""
    snapshot_dir = _export_catalogue(spark, data_dir, None, SNAPSHOT_DAY)
    return snapshot.read_records(spark, snapshot_dir, infer_types=True)


def team_counts_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
    report: Callable[[snapshot.Preview], object] = lambda preview: print(
        preview, file=sys.stderr
    ),
) -> DataFrame:
    """Write the delivery's record counts per team to the external catalog table `groupteams`.

    `report` is called with the schema and the first five records.
    """
    records = _read_headerless_records(spark, data_dir, files)
    return snapshot.count_teams(
        records, output or new_scratch_path(spark, "groupteams"), report=report
    )


def character_topic_publish(
    spark: SparkSession,
    data_dir: str,
    topic: Endpoint | None = None,
    files: str | None = None,
) -> DataFrame:
    """Publish each delivered record as a JSON message and return all messages in the topic."""
    topic = topic or Endpoint(f"{new_scratch_path(spark, 'topics')}/characters")
    snapshot.publish(_read_headerless_records(spark, data_dir, files), topic)
    return decode(read_messages(spark, topic)).select("value")


def character_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalogue through CSV, a topic and text files to show that no data is lost.

    Returns each character as received, with its occurrence count in `copies`.
    """
    root = new_scratch_path(spark, "catalogue_transfer")
    topic = Endpoint(f"{root}/topics/characters")
    snapshot_dir = _export_catalogue(spark, data_dir, f"{root}/snapshots", SNAPSHOT_DAY)
    snapshot.publish(snapshot.read_records(spark, snapshot_dir), topic)
    write_text_to_files(
        subscribe(spark, topic), f"{root}/received", f"{root}/checkpoint"
    )
    received = snapshot.read_published(spark, f"{root}/received")
    return received.groupBy(*CHARACTER).agg(count("*").alias("copies"))


def character_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters by gender, team, marital status and universe for the four charts."""
    return charts.build_dashboard_counts(read_table(spark, data_dir, "character_rows"))


def character_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters for every combination of the dashboard's dimensions."""
    return charts.build_cross_filter_cube(read_table(spark, data_dir, "character_rows"))


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's size and composition, counting characters in all their teams."""
    return teams.summarize_teams(read_table(spark, data_dir, "character_rows"))


def team_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group characters into networks that are connected through shared teams."""
    return teams.find_team_networks(read_table(spark, data_dir, "character_rows"))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each character's degrees of separation from the largest team."""
    return teams.compute_degrees_of_separation(
        read_table(spark, data_dir, "character_rows")
    )


def _export_catalogue(
    spark: SparkSession, data_dir: str, root: str | None, day: date
) -> str:
    characters = read_table(spark, data_dir, "character_rows")
    return snapshot.export(
        characters, root or new_scratch_path(spark, "snapshots"), day
    )


def _read_delivery_lines(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    return (
        read_lines(spark, files)
        if files
        else read_table(spark, data_dir, "character_lines")
    )


def _read_headerless_records(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    """Read headerless CSV from `files` if given, otherwise from a snapshot of `character_lines`."""
    if files:
        return snapshot.read_records(spark, files)
    records = delivery.records(read_table(spark, data_dir, "character_lines"))
    root = new_scratch_path(spark, "snapshots")
    snapshot_dir = snapshot.export(
        records.select(*CHARACTER_FIELDS), root, SNAPSHOT_DAY
    )
    return snapshot.read_records(spark, snapshot_dir)
