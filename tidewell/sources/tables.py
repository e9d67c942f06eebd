"""Read raw tables from a data directory. Each is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tidewell.sources.document_store import Collections, read_sources
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import COLLECTIONS, TABLES

# Cap the micro-batch size so that a failure reprocesses one batch, not the whole backlog.
MAX_BATCH_BYTES = 256 * 2**30


def table_endpoint(data_dir: str, name: str) -> Endpoint:
    """Return the endpoint for a raw table."""
    return Endpoint(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return table_endpoint(data_dir, name).read(spark, TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_collections(spark: SparkSession, data_dir: str) -> Collections:
    """Read all seven document collections, keyed by name."""
    return read_sources(
        spark, {name: table_endpoint(data_dir, name) for name in COLLECTIONS}
    )


def stream_endpoint(
    data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> Endpoint:
    """Return a raw table's streaming endpoint. Uses a glob, as a plain path must be a directory."""
    options = {"maxBytesPerTrigger": str(min(batch_bytes, MAX_BATCH_BYTES))}
    return Endpoint(f"{data_dir}/{{{name}}}.parquet", options=options)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a raw table directly from its files, with its declared schema."""
    return stream_endpoint(data_dir, name).read_stream(spark, TABLES[name])
