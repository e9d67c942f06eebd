"""Support ticket metrics: backlog, resolution time and preceding user activity."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    floor,
    greatest,
    inline,
    lead,
    lit,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
)

from tidewell.functions.columns import all_not_null
from tidewell.functions.times import month_of, seconds_between, timestamp
from tidewell.operators.frames import join_null_safe, union_all
from tidewell.operators.ordered import last_before, sum_before, with_running
from tidewell.operators.temporal import explode_date_ranges
from tidewell.operators.versions import get_latest_versions, newest, get_all_versions
from tidewell.sources.schemas import DOCUMENT_VERSION
from tidewell.storage.scratch import materialize


def is_unresolved() -> Column:
    """Return whether a ticket is open or pending."""
    return col("status").isin("open", "pending")


def compute_daily_backlog(
    tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the end-of-day count and average age of unresolved tickets per issue type.

    The backlog is reconstructed from the version history: a ticket's latest version on each day
    is valid until its next change.
    """
    versions = (
        get_all_versions(tickets, "ticket_id", "last_modified")
        .withColumn("first_day", greatest(to_date("last_modified"), lit(start_date)))
        .filter(col("first_day") <= end_date)
    )
    next_change = lead("first_day").over(
        Window.partitionBy("ticket_id").orderBy("first_day")
    )
    unresolved_ranges = (
        newest(versions, ["ticket_id", "first_day"], DOCUMENT_VERSION)
        .withColumn("last_day", coalesce(date_sub(next_change, 1), lit(end_date)))
        .filter(is_unresolved())
    )
    daily_totals = explode_date_ranges(
        unresolved_ranges,
        ["issue_type"],
        tickets=count("*"),
        dated=count("created_at"),
        created=F.sum(seconds_between(timestamp(start_date), "created_at")),
    )
    day_end_seconds = seconds_between(
        timestamp(start_date), date_add("day", 1).cast("timestamp_ntz")
    )
    total_age = F.sum(day_end_seconds * col("dated") - col("created")).cast("double")
    return daily_totals.groupBy(col("day").alias("backlog_date"), "issue_type").agg(
        F.sum("tickets").alias("tickets"),
        try_divide(total_age, 3600 * F.sum("dated")).alias("avg_age_hours"),
    )


def compute_resolution_percentiles(
    tickets: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated resolution time percentiles per month and issue type.

    Spark's `percentile` buffers a group's values in one task. Here they are ranked across tasks,
    and each percentile is interpolated between the two values adjacent to its position.
    """
    group_keys = ["created_month", "issue_type"]
    seconds = seconds_between("created_at", "updated_at").cast("double")
    duration_counts = materialize(
        get_latest_versions(
            tickets, "ticket_id", created_month=month_of("created_at"), seconds=seconds
        )
        .filter((col("status") == "closed") & (col("seconds") >= 0))
        .groupBy(*group_keys, "seconds")
        .count()
    )
    ranked = with_running(
        duration_counts, group_keys, ["seconds"], shorter=sum_before("count")
    )
    group_sizes = duration_counts.groupBy(group_keys).agg(
        F.sum("count").alias("tickets")
    )
    percentiles = (
        _percentile(percent).alias(f"p{percent}_seconds") for percent in percents
    )
    return (
        join_null_safe(ranked, group_sizes, group_keys, "inner")
        .groupBy(*group_keys, "tickets")
        .agg(*percentiles, F.max("seconds").alias("max_seconds"))
    )


def summarize_preceding_sessions(
    tickets: DataFrame, sessions: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarize the user's sessions and last page in the `lookback` window before each ticket.

    Counts are the difference between the user's running totals at the start and end of the
    window, which avoids a range join between tickets and sessions.
    """
    # On timestamp ties, the window start (-1) sorts before sessions (0) and the end (1) after.
    bound_times = {-1: col("created_at") - lookback, 1: col("created_at")}
    bounds = [
        struct(ts.alias("time"), lit(side).alias("side"))
        for side, ts in bound_times.items()
    ]
    windows = get_latest_versions(tickets, "ticket_id").select(
        "ticket_id", "user_id", inline(array(bounds))
    )
    running_totals = with_running(
        union_all(
            [windows, _aggregate_session_starts(sessions).withColumn("side", lit(0))]
        ),
        ["user_id"],
        ["time", "side", "ticket_id"],
        sessions_so_far=sum_before("started"),
        pages_so_far=sum_before("pages"),
        latest=last_before("session"),
    )
    side = col("side")
    session_count = F.sum(side * col("sessions_so_far"))
    latest_at_window_end = F.max(when(side == 1, col("latest")))
    return (
        running_totals.filter(side != 0)
        .groupBy("ticket_id")
        .agg(
            session_count.alias("sessions"),
            F.sum(side * col("pages_so_far")).alias("pages"),
            when(session_count > 0, latest_at_window_end).alias("latest"),
        )
        .select("ticket_id", "sessions", "pages", "latest.*")
    )


def _percentile(percent: int) -> Column:
    """Interpolate a percentile of `seconds`, using the cumulative count `shorter` as the rank."""
    position = percent * (col("tickets") - 1) / 100
    low, high = (
        F.max(when(col("shorter") <= rank, col("seconds")))
        for rank in (floor(position), ceil(position))
    )
    return low + (high - low) * (position % 1)


def _aggregate_session_starts(sessions: DataFrame) -> DataFrame:
    """Count sessions and pages per user and start time, keeping the session with the lowest id."""
    session = struct(col("session_id").alias("last_session_id"), "last_page")
    last_page = try_element_at("pages_visited", lit(-1))
    return (
        get_latest_versions(
            sessions,
            "session_id",
            pages=array_size("pages_visited"),
            last_page=last_page,
        )
        .filter(all_not_null("user_id", "start_time"))
        .groupBy("user_id", col("start_time").alias("time"))
        .agg(
            count("*").alias("started"),
            F.sum("pages").alias("pages"),
            F.min(session).alias("session"),
        )
    )
