"""User metrics: activity, retention and session concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from tidewell.analytics.reviews import valid_rating
from tidewell.analytics.tickets import is_unresolved
from tidewell.functions.columns import all_not_null
from tidewell.functions.times import hour_of, month_of, week_of
from tidewell.operators.frames import union_labelled
from tidewell.operators.ordered import sum_before, with_running
from tidewell.operators.versions import get_latest_versions, get_all_versions

ROLLING_WINDOW_DAYS = (1, 7, 28)

# 2^15 registers: a standard error of 0.6% in at most 32 KB.
HLL_PRECISION = 15


def build_user_overview(
    sessions: DataFrame,
    tickets: DataFrame,
    reviews: DataFrame,
    searches: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """Aggregate five collections into one row per user, using a union instead of joins."""
    recommendation_counts = get_latest_versions(
        recommendations, "user_id", listed=array_size("recommended_products")
    )
    facts = {
        "sessions": get_latest_versions(sessions, "session_id").select(
            "user_id", "start_time"
        ),
        "tickets": get_latest_versions(tickets, "ticket_id").select(
            "user_id", "status"
        ),
        "reviews": get_latest_versions(reviews, "review_id").select(
            "user_id", "rating"
        ),
        "searches": get_latest_versions(searches, "query_id").select("user_id"),
        "lists": recommendation_counts.select("user_id", "listed"),
    }

    def count_rows(kind: str) -> Column:
        return count_if(col("kind") == kind).alias(kind)

    return (
        union_labelled(facts, "kind")
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            count_rows("sessions"),
            F.max("start_time").alias("last_session_at"),
            count_rows("tickets"),
            count_if(is_unresolved()).alias("unresolved_tickets"),
            count_rows("reviews"),
            avg(valid_rating()).alias("avg_rating"),
            count_rows("searches"),
            zeroifnull(F.max("listed")).alias("recommended"),
        )
    )


def count_rolling_active_users(sessions: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each day with activity.

    Each active day is forward-filled until the user's next one. Every user then appears at most
    once per date, so the windows can use sums instead of distinct counts.
    """
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    activity_intervals = (
        _get_valid_sessions(sessions)
        .groupBy("user_id", to_date("start_time").alias("day"))
        .agg(count("*").alias("sessions"))
        .withColumn(
            "length",
            least(datediff(next_active_day, "day"), lit(max(ROLLING_WINDOW_DAYS))),
        )
        .groupBy("day", "length")
        .agg(F.sum("sessions").alias("sessions"), count("*").alias("users"))
    )

    def rolling_sum(days: int, column: str) -> Column:
        return F.sum(when(col("age") < days, col(column)))

    return (
        activity_intervals.withColumn(
            "age", explode(sequence(lit(0), col("length") - 1))
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            rolling_sum(1, "sessions").alias("sessions"),
            *(
                rolling_sum(days, "users").alias(f"users_{days}d")
                for days in ROLLING_WINDOW_DAYS
            ),
        )
        .filter(isnotnull("sessions"))
    )


def compute_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        _get_valid_sessions(sessions)
        .select("user_id", week_of("start_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it was first reached, for each hour with a session start.

    A session is active over the half-open interval [start_time, end_time).
    """
    # The zero delta samples the start of the hour, when sessions from earlier may set the peak.
    event_times = {1: col("start_time"), -1: col("end_time"), 0: hour_of("start_time")}
    events = [
        struct(ts.alias("time"), lit(delta).alias("step"))
        for delta, ts in event_times.items()
    ]
    net_changes = (
        get_latest_versions(sessions, "session_id")
        .filter(col("end_time") > col("start_time"))
        .select(inline(array(events)))
        .groupBy("time")
        .agg(F.sum("step").alias("change"), count_if(col("step") == 1).alias("started"))
    )
    open_sessions = col("open_before") + col("change")
    return (
        with_running(net_changes, [], ["time"], open_before=sum_before("change"))
        .groupBy(hour_of("time").alias("hour_start"))
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max(open_sessions).alias("peak_open"),
            min_by("time", struct(-open_sessions, "time")).alias("peak_at"),
        )
        .filter(col("sessions_started") > 0)
    )


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each day's users from all session versions."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION)
    return (
        get_all_versions(sessions, "user_id", "start_time")
        .groupBy(to_date("start_time").alias("day"))
        .agg(sketch.alias("users"), count("*").alias("documents"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per month and overall by merging the daily sketches."""
    return (
        sketches.withColumns({"month": month_of("day"), "all": lit(None).cast("date")})
        .unpivot(
            ["users", "documents"], ["day", "month", "all"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            F.sum("documents").alias("documents"),
        )
    )


def _get_valid_sessions(sessions: DataFrame) -> DataFrame:
    return get_latest_versions(sessions, "session_id").filter(
        all_not_null("user_id", "start_time")
    )
