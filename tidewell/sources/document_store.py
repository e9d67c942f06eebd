"""Read the shop's collections from the document store or from files of document versions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import (
    COLLECTIONS,
    NATIVE_NAMES,
    PRICE_LIST,
    TABLES,
    TEXT,
    TIME,
)

# One DataFrame per collection, keyed by its name in `COLLECTIONS`.
Collections = Mapping[str, DataFrame]

MONGODB = "mongodb"

_NATIVE_TYPES = {PRICE_LIST: "ARRAY<STRUCT<date: TIMESTAMP_NTZ, price: DOUBLE>>"}


def read_sources(spark: SparkSession, sources: Mapping[str, Endpoint]) -> Collections:
    """Read all seven collections, each from the source with the same name."""
    return {name: read_collection(spark, sources[name], name) for name in COLLECTIONS}


def read_collection(spark: SparkSession, source: Endpoint, name: str) -> DataFrame:
    """Read a collection with the declared schema of its raw table.

    For MongoDB, native field names are mapped to column names and `_id` is hashed into `doc_id`.
    `stored_at` is null unless the MongoDB source sets `arrival_field`.
    """
    if source.format != MONGODB:
        return source.read(spark, TABLES[name])
    schema, columns = {"_id": TEXT}, []
    for field, sql_type in COLLECTIONS[name].items():
        native_name = NATIVE_NAMES.get(field, field)
        schema[native_name] = _NATIVE_TYPES.get(sql_type, sql_type)
        columns.append(col(native_name).cast(sql_type).alias(field))
    stored_at = null_arrival_time()
    if source.arrival_field:
        schema[source.arrival_field] = TIME
        stored_at = col(source.arrival_field).alias("stored_at")
    return source.read(spark, schema).select(
        xxhash64("_id").alias("doc_id"), *columns, stored_at
    )


def null_arrival_time() -> Column:
    """Return a null `stored_at` column for a source that does not record arrival times."""
    return lit(None).cast(TIME).alias("stored_at", metadata={"is_recorded": False})


def require_populated_column(df: DataFrame, column: str) -> None:
    """Raise `ValueError` if the column's metadata marks it as not recorded by the source."""
    if not df.schema[column].metadata.get("is_recorded", True):
        raise ValueError(
            f"The source does not record {column}; name its arrival_field."
        )
