"""Raw table schemas, as mappings of column name to SQL type. Schemas are never inferred."""

from collections.abc import Mapping

TEXT = "STRING"
TEXT_ARRAY = "ARRAY<STRING>"
TIME = "TIMESTAMP_NTZ"
INT = "INT"
LONG = "BIGINT"
DOUBLE = "DOUBLE"
BYTES = "BINARY"
PRICE_LIST = "ARRAY<STRUCT<price_date: TIMESTAMP_NTZ, price: DOUBLE>>"

# Schemas of the shop's collections. The first field of each collection is its business key.
COLLECTIONS = {
    "session_docs": {
        "session_id": TEXT,
        "user_id": TEXT,
        "start_time": TIME,
        "end_time": TIME,
        "pages_visited": TEXT_ARRAY,
        "device": TEXT,
        "actions": TEXT_ARRAY,
        "last_modified": TIME,
    },
    "price_docs": {
        "product_id": TEXT,
        "price_changes": PRICE_LIST,
        "current_price": DOUBLE,
        "currency": TEXT,
        "last_modified": TIME,
    },
    "event_docs": {
        "event_id": TEXT,
        "event_time": TIME,
        "event_type": TEXT,
        "details": TEXT,
        "last_modified": TIME,
    },
    "ticket_docs": {
        "ticket_id": TEXT,
        "user_id": TEXT,
        "status": TEXT,
        "issue_type": TEXT,
        "messages": TEXT_ARRAY,
        "created_at": TIME,
        "updated_at": TIME,
        "last_modified": TIME,
    },
    "recommendation_docs": {
        "user_id": TEXT,
        "recommended_products": TEXT_ARRAY,
        "last_updated": TIME,
        "last_modified": TIME,
    },
    "review_docs": {
        "review_id": TEXT,
        "user_id": TEXT,
        "product_id": TEXT,
        "review_text": TEXT,
        "rating": INT,
        "moderation_status": TEXT,
        "flags": TEXT_ARRAY,
        "submitted_at": TIME,
        "last_modified": TIME,
    },
    "search_docs": {
        "query_id": TEXT,
        "user_id": TEXT,
        "query_text": TEXT,
        "searched_at": TIME,
        "filters": TEXT,
        "results_count": INT,
        "last_modified": TIME,
    },
}

# String fields that contain schemaless JSON.
JSON_FIELDS = ("details", "filters")

# Fields that have a different name in the document store, its exports and other JSON payloads.
NATIVE_NAMES = {
    "event_time": "timestamp",
    "searched_at": "timestamp",
    "price_date": "date",
}

# Document versions are ordered by modification time, with the document ID as the tiebreaker.
DOCUMENT_VERSION = ("last_modified", "doc_id")

CHARACTER = {
    "id": LONG,
    "page_id": LONG,
    "character_name": TEXT,
    "universe": TEXT,
    "url": TEXT,
    "identity_kind": TEXT,
    "gender": TEXT,
    "marital": TEXT,
    "teams": TEXT,
    "weight": DOUBLE,
    "creators": TEXT,
}

# Names of the `CHARACTER` columns in CSV files and messages, in file order.
CHARACTER_FIELDS = (
    "id",
    "PageID",
    "Name",
    "Universe",
    "URL",
    "Identity",
    "Gender",
    "Marital",
    "Teams",
    "Weight",
    "Creators",
)

MESSAGE = {
    "msg_offset": LONG,
    "partition_no": LONG,
    "topic": TEXT,
    "msg_key": BYTES,
    "msg_value": BYTES,
    "sent_at": TIME,
}

TABLES = {
    **{
        name: {"doc_id": LONG, **fields, "stored_at": TIME}
        for name, fields in COLLECTIONS.items()
    },
    "dump_lines": {"line_id": LONG, "collection_name": TEXT, "line_text": TEXT},
    "character_rows": CHARACTER,
    "character_lines": {
        "line_id": LONG,
        "file_name": TEXT,
        "line_no": LONG,
        "line_text": TEXT,
    },
    "topic_messages": MESSAGE,
}


def get_key_column(collection: str) -> str:
    """Return the key column that identifies a document across its versions."""
    return next(iter(COLLECTIONS[collection]))


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
