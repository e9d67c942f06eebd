"""Headerless CSV snapshots of the catalogue, and the jobs that read them."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct, to_json, trim
from pyspark.sql.types import StructType

from tidewell.functions.columns import prevent_inlining
from tidewell.functions.csv_records import DIALECT, split_record
from tidewell.sources import topic
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import CHARACTER, CHARACTER_FIELDS, TEXT, to_ddl
from tidewell.storage.files import Location

log = logging.getLogger(__name__)

RECORD_SCHEMA = to_ddl(dict.fromkeys(CHARACTER_FIELDS, TEXT))

# Quoted fields may contain newlines, so files are not splittable and must stay small.
RECORDS_PER_FILE = 1_000_000

# Empty marker file that identifies a snapshot directory, whose CSV quoting is known to be valid.
SNAPSHOT_MARKER = "_SNAPSHOT"

PREVIEW_ROWS = 5

_WRITE_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
}
_READ_OPTIONS = {**DIALECT, "lineSep": "\n", "multiLine": "true"}


@dataclass(frozen=True)
class Preview:
    """The schema and first few records of a job's input."""

    schema: StructType
    records: list[Row]

    def __str__(self) -> str:
        return "\n".join([self.schema.treeString(), *map(str, self.records)])


def export(df: DataFrame, root: str, day: date) -> str:
    """Write or overwrite the snapshot at `root/year/month/day` and return its path.

    All values round-trip unchanged, except that empty strings become null.
    """
    snapshot_dir = f"{root}/{day:%Y/%m/%d}"
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(snapshot_dir)
    Location(df.sparkSession, f"{snapshot_dir}/{SNAPSHOT_MARKER}").touch()
    return snapshot_dir


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot with the character table's schema, failing on malformed records."""
    return spark.read.options(**_READ_OPTIONS).csv(
        path, to_ddl(CHARACTER), mode="FAILFAST"
    )


def read_records(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read headerless CSV into eleven string columns, named by position.

    Each non-blank line is one record, so a truncated line cannot corrupt the next and large files
    are splittable. Quoted fields may span lines only in a directory written by `export`, or with
    `multi_line`. `infer_types` requires a second pass and files with eleven columns.
    """
    multi_line = multi_line or Location(spark, f"{path}/{SNAPSHOT_MARKER}").exists()
    reader = spark.read.options(**(_READ_OPTIONS if multi_line else DIALECT))
    if infer_types and (inferred := reader.csv(path, inferSchema=True)).columns:
        return inferred.toDF(*CHARACTER_FIELDS)
    if multi_line:
        return reader.csv(path, RECORD_SCHEMA)
    record = prevent_inlining(split_record("value", CHARACTER_FIELDS)).alias("record")
    return (
        spark.read.text(path)
        .filter(trim("value") != "")
        .select(record)
        .select("record.*")
    )


def count_teams(
    records: DataFrame,
    path: str,
    table_name: str = "groupteams",
    report: Callable[[Preview], object] = log.info,
) -> DataFrame:
    """Overwrite an external catalog table with the record count per unsplit `Teams` value.

    `report` is called with a preview of the records before the write.
    """
    report(Preview(records.schema, records.head(PREVIEW_ROWS)))
    counts = records.groupBy(col("Teams").alias("teams")).count()
    counts.write.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
    return records.sparkSession.table(table_name)


def publish(records: DataFrame, destination: Endpoint) -> None:
    """Publish each record to a topic as a JSON object, omitting null fields."""
    message = to_json(struct(*CHARACTER_FIELDS), {"ignoreNullFields": "true"})
    topic.publish(records.select(message.alias("value")), destination)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read published messages from text files and cast them to the character table's schema."""
    field_mapping = zip(CHARACTER_FIELDS, CHARACTER.items(), strict=True)
    return spark.read.json(path, RECORD_SCHEMA, mode="FAILFAST").select(
        *(
            col(field).cast(sql_type).alias(name)
            for field, (name, sql_type) in field_mapping
        )
    )
