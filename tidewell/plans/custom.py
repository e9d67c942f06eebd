"""Table plans beyond the seven shop tables. They also serve as examples of custom plans."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import array_size, lower

from tidewell.plans.rules import not_null
from tidewell.plans.shop import PLANS, SUPPORT_TICKETS, USER_SESSIONS
from tidewell.plans.table import TablePlan

# The latest review per user and product. Demonstrates a composite key and a derived column.
LATEST_VERDICTS = TablePlan(
    name="latest_verdicts",
    columns=[
        "user_id",
        "product_id",
        "review_id",
        "rating",
        "flag_count",
        "last_modified",
    ],
    keys=["user_id", "product_id"],
    transform=lambda: {
        "user_id": lower("user_id"),
        "product_id": lower("product_id"),
        "review_id": lower("review_id"),
        "flag_count": array_size("flags"),
    },
    shape_rules=[not_null("user_id"), not_null("product_id")],
)

# All events with a non-null id, along with the id of their source document.
UNCHECKED_EVENTS = TablePlan(
    name="unchecked_events",
    columns=["event_id", "doc_id", "event_time", "event_type", "last_modified"],
    keys=["event_id"],
    transform=lambda: {"event_id": lower("event_id")},
    shape_rules=[not_null("event_id")],
)

# Tickets with a watermark on arrival time, which is unaffected by late data or clock skew.
TICKETS_BY_ARRIVAL = replace(SUPPORT_TICKETS, arrival="stored_at")

# Sessions without constraints, so that any difference from the source is due to timing.
UNCHECKED_SESSIONS = replace(
    USER_SESSIONS,
    name="unchecked_sessions",
    shape_rules=[not_null("session_id"), not_null("last_modified")],
    constraints=[],
)


def _lowercase_id_columns(columns: Sequence[str]) -> dict[str, Column]:
    return {name: lower(name) for name in columns if name.endswith("_id")}


# Plans for the collections containing user data. Each loads all documents with a non-null key.
USER_DATA_PLANS = {
    name: replace(
        plan,
        transform=partial(_lowercase_id_columns, plan.columns),
        shape_rules=[not_null(plan.keys[0])],
        constraints=[],
    )
    for name, plan in PLANS.items()
    if "user_id" in plan.columns
}
