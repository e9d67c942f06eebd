"""Table plans for the seven replicated web shop tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exists, lit, lower

from tidewell.plans import rules
from tidewell.plans.rules import Rule
from tidewell.plans.table import TablePlan
from tidewell.sources.schemas import COLLECTIONS, JSON_FIELDS, TIME, get_key_column


def _build_table_plan(
    name: str,
    collection: str,
    *,
    shape_rules: Sequence[Rule] = (),
    constraints: Sequence[Rule] = (),
    **conversions: Callable[[Column], Column],
) -> TablePlan:
    """Build a plan from the shared defaults plus table-specific rules and conversions.

    Ids must be UUIDs and are lowercased, timestamps are required, and no column is nullable. JSON
    must be valid and is loaded unchanged; missing JSON becomes the JSON literal `null`.
    """
    fields = COLLECTIONS[collection]
    id_fields = [field for field in fields if field.endswith("_id")]
    time_fields = [field for field in fields if fields[field] == TIME]
    json_fields = [field for field in fields if field in JSON_FIELDS]
    required_fields = [field for field in fields if field not in json_fields]
    conversions |= dict.fromkeys(id_fields, lower) | dict.fromkeys(
        json_fields, _coalesce_json_null
    )
    return TablePlan(
        name=name,
        columns=list(fields),
        keys=[get_key_column(collection)],
        transform=lambda: {
            field: convert(col(field)) for field, convert in conversions.items()
        },
        shape_rules=[
            *map(rules.not_null, time_fields),
            *map(rules.valid_json, json_fields),
            *shape_rules,
        ],
        constraints=[
            *map(rules.not_null, required_fields),
            *map(rules.valid_uuid, id_fields),
            *constraints,
        ],
    )


def _coalesce_json_null(text: Column) -> Column:
    return coalesce(text, lit("null"))


def _to_money(price: Column) -> Column:
    """Cast to decimal(10, 2), rounding half away from zero; null if non-finite or out of range."""
    return price.try_cast("decimal(10, 2)")


def _has_null_price_fields(changes: Column) -> Column:
    return changes.isNull() | exists(
        changes, lambda change: change["price_date"].isNull() | change["price"].isNull()
    )


USER_SESSIONS = _build_table_plan("user_sessions", "session_docs")
PRODUCT_PRICE_HISTORY = _build_table_plan(
    "product_price_history",
    "price_docs",
    shape_rules=[
        rules.not_null("current_price"),
        Rule("price_changes", "complete", _has_null_price_fields),
    ],
    constraints=[
        rules.max_length("currency", 3),
        rules.convertible("current_price", "range", _to_money),
    ],
    current_price=_to_money,
)
EVENT_LOGS = _build_table_plan(
    "event_logs", "event_docs", constraints=[rules.max_length("event_type", 50)]
)
SUPPORT_TICKETS = _build_table_plan(
    "support_tickets",
    "ticket_docs",
    constraints=[rules.max_length("status", 20), rules.max_length("issue_type", 20)],
)
USER_RECOMMENDATIONS = _build_table_plan("user_recommendations", "recommendation_docs")
MODERATION_QUEUE = _build_table_plan(
    "moderation_queue",
    "review_docs",
    constraints=[
        rules.in_range("rating", 1, 5),
        rules.max_length("moderation_status", 20),
    ],
)
SEARCH_QUERIES = _build_table_plan("search_queries", "search_docs")

# The target table plan for each source collection, in the order a cycle loads them.
PLANS = {
    "session_docs": USER_SESSIONS,
    "price_docs": PRODUCT_PRICE_HISTORY,
    "event_docs": EVENT_LOGS,
    "ticket_docs": SUPPORT_TICKETS,
    "recommendation_docs": USER_RECOMMENDATIONS,
    "review_docs": MODERATION_QUEUE,
    "search_docs": SEARCH_QUERIES,
}
