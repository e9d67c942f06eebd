"""The two aggregate views over the replicated tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col, lit, try_divide

from tidewell.functions.times import seconds_between
from tidewell.plans.shop import SUPPORT_TICKETS, USER_SESSIONS
from tidewell.plans.table import TablePlan

# Additive measure present in every view: the row count per group.
MEMBER_COUNT = "members"


@dataclass(frozen=True)
class ViewPlan:
    """An aggregate view built on exact sums, so it supports full and incremental refreshes.

    Attributes:
        name: The view's name.
        table: The source table.
        groups: The grouping columns.
        summands: Returns the expressions to sum per group, by name, including `MEMBER_COUNT`.
        figures: Returns the view's metric columns, derived from those sums.
    """

    name: str
    table: TablePlan
    groups: Sequence[str]
    summands: Callable[[], dict[str, Column]]
    figures: Callable[[], dict[str, Column]]


def _mean(sum_column: str) -> Column:
    return try_divide(col(sum_column).cast("double"), MEMBER_COUNT)


USER_ACTIVITY = ViewPlan(
    name="user_activity",
    table=USER_SESSIONS,
    groups=["user_id"],
    summands=lambda: {
        MEMBER_COUNT: lit(1),
        "seconds": seconds_between("start_time", "end_time"),
        "pages": array_size("pages_visited"),
    },
    figures=lambda: {
        "total_sessions": col(MEMBER_COUNT),
        "avg_session_duration": _mean("seconds"),
        "total_pages_viewed": col("pages"),
    },
)

SUPPORT_EFFICIENCY = ViewPlan(
    name="support_efficiency",
    table=SUPPORT_TICKETS,
    groups=["status", "issue_type"],
    summands=lambda: {
        MEMBER_COUNT: lit(1),
        "seconds": seconds_between("created_at", "updated_at"),
    },
    figures=lambda: {
        "ticket_count": col(MEMBER_COUNT),
        "avg_resolution_time": _mean("seconds"),
    },
)

VIEWS = (USER_ACTIVITY, SUPPORT_EFFICIENCY)
