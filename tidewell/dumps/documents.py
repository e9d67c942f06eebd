"""Parse JSON-lines exports into typed columns.

Input lines have the columns `line_id`, `collection_name` and `line_text`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, struct, to_json, transform

from tidewell.functions import json_values as js
from tidewell.functions.columns import all_not_null, prevent_inlining
from tidewell.sources import schemas
from tidewell.sources.schemas import COLLECTIONS, JSON_FIELDS, NATIVE_NAMES
from tidewell.sources.text_files import read_lines

# Maps exported collection names to internal names.
EXPORTED_COLLECTIONS = {
    "UserSessions": "session_docs",
    "ProductPriceHistory": "price_docs",
    "EventLogs": "event_docs",
    "SupportTickets": "ticket_docs",
    "UserRecommendations": "recommendation_docs",
    "ModerationQueue": "review_docs",
    "SearchQueries": "search_docs",
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines of JSON-lines files whose names begin with their collection's: `EventLogs.json`."""
    collection = regexp_extract("file_name", r"/(\p{Alpha}*)[^/]*\z", 1)
    lines = read_lines(spark, path)
    return lines.select("line_id", collection.alias("collection_name"), "line_text")


def parse(lines: DataFrame, collections: Iterable[str]) -> DataFrame:
    """Add the parsed `document` and a typed column for each field of the collections.

    The document is null unless the line is exactly one JSON object. A field is null if its key
    is missing or its value has the wrong type.
    """
    fields = {
        name: sql_type
        for collection in collections
        for name, sql_type in COLLECTIONS[collection].items()
    }
    document_type = js.object_type(NATIVE_NAMES.get(name, name) for name in fields)
    parsed = lines.withColumn(
        "document", prevent_inlining(js.parse_json("line_text", document_type))
    )
    return parsed.withColumns(
        {name: _convert_field(name, sql_type) for name, sql_type in fields.items()}
    )


def has_missing_field(collection: str) -> Column:
    """Return whether a document lacks a collection field. An explicit null counts as present."""
    return ~all_not_null(*map(_get_document_field, COLLECTIONS[collection]))


def has_invalid_timestamp(collection: str) -> Column:
    """Return whether any of the collection's timestamp fields is null after parsing."""
    fields = COLLECTIONS[collection]
    return ~all_not_null(*(name for name in fields if fields[name] == schemas.TIME))


def _get_document_field(field: str) -> Column:
    return col(f"document.{NATIVE_NAMES.get(field, field)}")


def _convert_field(field: str, sql_type: str) -> Column:
    convert = to_json if field in JSON_FIELDS else _CONVERTERS[sql_type]
    return convert(_get_document_field(field))


def _as_integer(value: Column) -> Column:
    return F.round(js.as_lenient_number(value)).try_cast("int")


def _as_price_list(value: Column) -> Column:
    def as_price_change(change: Column) -> Column:
        return struct(
            js.as_time(change["date"]).alias("price_date"),
            js.as_lenient_number(change["price"]).alias("price"),
        )

    change_type = js.object_type(["date", "price"])
    return transform(value.try_cast(f"array<{change_type}>"), as_price_change)


_CONVERTERS = {
    schemas.TEXT: js.as_string,
    schemas.TEXT_ARRAY: js.as_strings,
    schemas.TIME: js.as_time,
    schemas.INT: _as_integer,
    schemas.DOUBLE: js.as_lenient_number,
    schemas.PRICE_LIST: _as_price_list,
}
