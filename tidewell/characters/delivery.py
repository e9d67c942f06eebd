"""Validate deliveries (CSV files with a header) and merge them into the character table.

The input is a DataFrame of numbered lines, as returned by `sources.text_files.read_lines`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from tidewell.characters.fields import typed_columns
from tidewell.functions.columns import all_not_null, prevent_inlining
from tidewell.functions.csv_records import has_field_count, is_well_quoted, split_record
from tidewell.functions.text import DECIMAL, matches, parse_decimal, parse_integer
from tidewell.plans.rules import Rule, convertible, not_null
from tidewell.plans.table import TablePlan
from tidewell.replication.load import StagedLoad, stage, stage_rows
from tidewell.sources.schemas import CHARACTER, CHARACTER_FIELDS
from tidewell.storage.store import ROWS, Store

CHARACTERS = TablePlan(
    name="characters",
    columns=list(CHARACTER),
    keys=["id"],
    transform=typed_columns,
    shape_rules=[
        Rule("line_text", "quoting", lambda line: ~is_well_quoted(line)),
        Rule(
            "line_text",
            "field_count",
            lambda line: ~has_field_count(line, len(CHARACTER)),
        ),
    ],
    constraints=[
        not_null("id"),
        convertible("id", "number", parse_integer),
        convertible("PageID", "number", parse_integer),
        convertible("Weight", "number", parse_decimal),
    ],
    version=["line_id"],
)

# Candidate types for schema inference, ordered from narrowest to widest.
_WIDENING_TYPES = ["int", "bigint", "double", "string"]


def records(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines, and add a string column for each CSV field."""
    is_record = (col("line_no") != 1) & (trim("line_text") != "")
    record = prevent_inlining(split_record("line_text", CHARACTER_FIELDS))
    return (
        lines.filter(is_record)
        .withColumn("record", record)
        .select(*lines.columns, "record.*")
    )


def initialize_table(characters: DataFrame, path: str) -> None:
    """Create the character table from typed rows if it does not exist.

    Rows that share an id are assumed to be exact duplicates.
    """
    table = Store(characters.sparkSession, path)
    if ROWS not in table:
        null_line_id = lit(None).cast("bigint")
        stage_rows(
            CHARACTERS, characters.distinct().withColumn("line_id", null_line_id), table
        )
        table.publish()


def load(lines: DataFrame, path: str) -> StagedLoad:
    """Atomically upsert a delivery into the character table.

    The last valid line for each id replaces the entire row. Invalid lines are quarantined with
    their file name and rejection reason.
    """
    table = Store(lines.sparkSession, path)
    staged = stage(CHARACTERS, records(lines), table)
    table.publish()
    return staged


def merge(lines: DataFrame, path: str) -> DataFrame:
    """Upsert a delivery and return every row of the merged table with its merge action.

    `merge_action` is `inserted`, `updated`, `unchanged`, or `kept` for rows not in the delivery.
    `changed_fields` is the number of columns changed by an update.
    """
    staged = load(lines, path)
    existing = staged.before.read().select("id", struct(*CHARACTER).alias("old"))
    incoming = staged.rows.read().select("id", struct(*CHARACTER).alias("new"))
    change_flags = [~equal_null(f"old.{name}", f"new.{name}") for name in CHARACTER]
    change_count = sum(flag.cast("int") for flag in change_flags)
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("changed_fields") > 0, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(incoming, "id", "full")
        .withColumn(
            "changed_fields",
            when(all_not_null("old", "new"), change_count).otherwise(0),
        )
        .withColumn("merged", coalesce("new", "old"))
        .select("merged.*", action.alias("merge_action"), "changed_fields")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and count non-null and null values."""
    type_index = (
        when(col("integer").try_cast("int").isNotNull(), 0)
        .when(isnotnull("integer"), 1)
        .when(matches("field", DECIMAL), 2)
        .when(isnotnull("field"), 3)
    )
    widest_type = get(lit(_WIDENING_TYPES), F.max(type_index))
    return (
        records(lines)
        .unpivot("file_name", list(CHARACTER_FIELDS), "column_name", "field")
        .withColumn("integer", parse_integer("field"))
        .groupBy("file_name", "column_name")
        .agg(
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count("field").alias("filled"),
            count_if(isnull("field")).alias("missing"),
        )
    )
