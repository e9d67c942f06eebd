"""Ingest an export into typed tables. Each line is parsed once, and none is silently dropped."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidewell.dumps import documents
from tidewell.dumps.documents import EXPORTED_COLLECTIONS
from tidewell.functions.columns import all_not_null
from tidewell.operators.frames import union_all
from tidewell.operators.versions import lowercase_ids
from tidewell.plans.rules import violates_any
from tidewell.plans.shop import PRODUCT_PRICE_HISTORY, USER_SESSIONS
from tidewell.replication.cycle import Database, run_cycle
from tidewell.replication.shaping import QUARANTINE, REJECTED, SKIPPED
from tidewell.sources.document_store import null_arrival_time
from tidewell.sources.schemas import COLLECTIONS
from tidewell.storage.store import ROUTE, Store

MALFORMED = "malformed"
STAGED = "staged"
LOADED = "loaded"

# The rows written by a single call, keyed by collection name or `QUARANTINE`.
IngestedTables = dict[str, DataFrame]

_LINE_COLUMNS = ("line_id", "collection_name", "outcome")

# The hash distinguishes a re-ingested line from the line at the same position in another export.
_LINE_KEY = ["line_id", "line_hash"]


def stage_collections(lines: DataFrame, store: Store) -> IngestedTables:
    """Split a mixed export into one typed staging table per collection.

    A line is `malformed` if it is not a single JSON object. Otherwise it is validated against its
    collection's schema and marked `missing_field`, `bad_date` or `staged`. Mistyped values become
    null and are left to the table's constraints. Unknown collections are quarantined as raw text.
    """
    outcome = when(isnull("document"), MALFORMED)
    for exported_name, collection in EXPORTED_COLLECTIONS.items():
        outcome = outcome.when(
            col("collection_name") == exported_name,
            when(documents.has_missing_field(collection), "missing_field")
            .when(documents.has_invalid_timestamp(collection), "bad_date")
            .otherwise(STAGED),
        )
    parsed = documents.parse(lines, COLLECTIONS).withColumn(
        "outcome", outcome.otherwise(STAGED)
    )
    return _publish_and_quarantine(
        parsed, col("outcome") == STAGED, EXPORTED_COLLECTIONS, store
    )


def count_outcomes(tables: IngestedTables) -> DataFrame:
    """Return the line count and first line ID per collection and outcome."""
    return (
        union_all(lines.select(*_LINE_COLUMNS) for lines in tables.values())
        .groupBy("collection_name", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def restore(lines: DataFrame, database: Database) -> None:
    """Stage an export in the database directory, load the tables and refresh the views.

    If versions of a key have the same change timestamp, the later line takes precedence.
    """
    staged = stage_collections(lines, Store(database.spark, f"{database.path}/staging"))
    collections = {
        name: staged[name].select(
            col("line_id").alias("doc_id"), *fields, null_arrival_time()
        )
        for name, fields in COLLECTIONS.items()
    }
    run_cycle(collections, database, strict=False)


def load_sessions(lines: DataFrame, store: Store) -> DataFrame:
    """Load exported sessions as typed rows and return each line with its outcome.

    Unlike a typed source, raw JSON distinguishes a missing field from an explicit null. A missing
    field or invalid date marks the line `skipped`, while an explicit null violates a constraint
    and marks it `rejected`. Data columns are populated only for `loaded` lines.
    """
    is_skipped = documents.has_missing_field("session_docs") | violates_any(
        USER_SESSIONS.shape_rules
    )
    error = when(is_skipped, SKIPPED).when(
        violates_any(USER_SESSIONS.constraints), REJECTED
    )
    loaded, quarantined = _load_collection(lines, "UserSessions", error, store)
    return union_all(
        [loaded.drop("collection_name"), quarantined.select("line_id", "outcome")]
    )


def load_prices(lines: DataFrame, store: Store) -> DataFrame:
    """Load exported price histories and return one row per price change.

    Prices may be numbers or strings. If any field or array element cannot be converted, the
    entire line is skipped.
    """
    is_invalid = violates_any(PRODUCT_PRICE_HISTORY.shape_rules)
    error = when(is_invalid | ~all_not_null("product_id", "currency"), SKIPPED)
    loaded, _ = _load_collection(lines, "ProductPriceHistory", error, store)
    return loaded.select(
        "*", posexplode("price_changes").alias("position", "change")
    ).select(
        "line_id",
        (col("position") + 1).alias("element_no"),
        "product_id",
        "currency",
        "change.*",
        "current_price",
    )


def _load_collection(
    lines: DataFrame, exported_name: str, error: Column, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Load one collection and return its loaded and quarantined lines.

    `error` evaluates to the outcome for an invalid document and to null for a valid one.
    """
    collection = EXPORTED_COLLECTIONS[exported_name]
    parsed = documents.parse(
        lines.filter(col("collection_name") == exported_name), [collection]
    )
    outcome = coalesce(when(isnull("document"), MALFORMED), error, lit(LOADED))
    validated = parsed.withColumns({"outcome": outcome, **lowercase_ids(parsed)})
    tables = _publish_and_quarantine(
        validated, col("outcome") == LOADED, [exported_name], store
    )
    return tables[collection], tables[QUARANTINE]


def _publish_and_quarantine(
    parsed: DataFrame, is_valid: Column, exported_names: Iterable[str], store: Store
) -> IngestedTables:
    """Publish valid lines from the collections in `exported_names` and quarantine the rest."""
    parsed = parsed.withColumn("line_hash", xxhash64("collection_name", "line_text"))
    route = when(~is_valid, QUARANTINE)
    columns_by_table = {QUARANTINE: ["line_text"]}
    for exported_name in exported_names:
        collection = EXPORTED_COLLECTIONS[exported_name]
        route = route.when(col("collection_name") == exported_name, collection)
        columns_by_table[collection] = list(COLLECTIONS[collection])
    for name, columns in columns_by_table.items():
        fields = [
            parsed.schema[column] for column in (*_LINE_COLUMNS, *columns, "line_hash")
        ]
        store.declare(name, StructType(fields), _LINE_KEY)

    routed = (
        parsed.drop("document")
        .withColumn(ROUTE, route.otherwise(QUARANTINE))
        .withColumn("line_text", when(col(ROUTE) == QUARANTINE, col("line_text")))
    )
    appended = store.append_routed(routed, list(columns_by_table))
    store.publish()
    return {
        name: dataset.read().drop("line_hash") for name, dataset in appended.items()
    }
