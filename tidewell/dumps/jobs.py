"""JSON import and export jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidewell.dumps import ingest, json_columns
from tidewell.dumps.documents import read_export
from tidewell.replication.cycle import Database
from tidewell.sources.tables import read_table
from tidewell.storage.scratch import new_scratch_path
from tidewell.storage.store import Store


def dump_ingest_collections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Ingest a mixed export into seven staging tables and count the lines by outcome.

    Reads the JSON Lines files at `files` if given, otherwise the `dump_lines` table in `data_dir`.
    """
    lines = (
        read_export(spark, files)
        if files
        else read_table(spark, data_dir, "dump_lines")
    )
    store = Store(spark, output or new_scratch_path(spark, "staging"))
    return ingest.count_outcomes(ingest.stage_collections(lines, store))


def dump_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the seven keyed tables and both views from an export and return their row counts."""
    database = Database(spark, output or new_scratch_path(spark, "database"))
    ingest.restore(read_table(spark, data_dir, "dump_lines"), database)
    return database.row_counts()


def dump_load_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exported sessions into a typed table and report the outcome of each line."""
    store = Store(spark, output or new_scratch_path(spark, "dumped_sessions"))
    return ingest.load_sessions(read_table(spark, data_dir, "dump_lines"), store)


def dump_load_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exported price histories, parsing nested dates and prices stored as strings."""
    store = Store(spark, output or new_scratch_path(spark, "dumped_prices"))
    return ingest.load_prices(read_table(spark, data_dir, "dump_lines"), store)


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's fields and JSON types to detect schema drift before loads fail."""
    return json_columns.profile_fields(read_table(spark, data_dir, "dump_lines"))


def canonical_search_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group searches by their filters, using the equality semantics of a binary JSON column."""
    return json_columns.group_equal_json(
        read_table(spark, data_dir, "search_docs"), "filters"
    )


def price_history_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export price histories for a database JSON column, then read back and return the result.

    The store at `output` records the path of the latest complete export in `state["files"]`.
    """
    store = Store(spark, output or new_scratch_path(spark, "price_histories"))
    store.state["files"] = export_path = store.new_path()
    json_columns.write_price_histories(
        read_table(spark, data_dir, "price_docs"), export_path
    )
    store.publish()
    return json_columns.read_price_histories(spark, export_path)
