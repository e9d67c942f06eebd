"""Traffic forecasting and anomaly detection for the event log."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    lit,
    ln,
    sequence,
    size,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tidewell.functions.columns import all_not_null
from tidewell.functions.times import hour_of, timestamp
from tidewell.operators.frames import from_rows
from tidewell.operators.ordered import with_row_number
from tidewell.operators.parsing import with_json_fields
from tidewell.operators.versions import get_latest_versions
from tidewell.storage.scratch import materialize, materialize_with_metrics

EVENT_TYPES = ("login", "view", "purchase", "logout")

HOURS_PER_WEEK = 168

# Family-wise error rate: the accepted probability of flagging anything in an anomaly-free log.
FALSE_ALARM_RATE = 0.01


def forecast_volume(
    events: DataFrame,
    start: datetime,
    cutoff: datetime,
    event_types: Sequence[str] = EVENT_TYPES,
    level_period: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Forecast a week of hourly counts per event type from `cutoff`, using history since `start`.

    The forecast is the type's mean over the last `level_period`, multiplied by hour-of-day and
    day-of-week seasonal factors. The factors are pooled over all history and types to keep them
    stable for rare types. `actual` and the `week_before` count are included for comparison.
    """
    counts = _count_hourly_events(
        events, event_types, start, cutoff + timedelta(hours=HOURS_PER_WEEK - 1)
    )
    hour = col("hour_start")
    training_count = col("known")
    # There is one row per type and calendar hour, so these windows do not grow with event volume.
    type_window = Window.partitionBy("event_type")
    recent_count = when(hour >= timestamp(cutoff - level_period), training_count)
    overall_mean = avg(when(training_count.isNotNull(), col("at_hour"))).over(
        type_window
    )
    seasonality = try_divide(
        col("at_hour") * col("on_weekday"), overall_mean * overall_mean
    )
    return (
        counts.withColumn("known", when(hour < timestamp(cutoff), col("actual")))
        .withColumn(
            "at_hour", avg(training_count).over(Window.partitionBy(F.hour(hour)))
        )
        .withColumn(
            "on_weekday", avg(training_count).over(Window.partitionBy(weekday(hour)))
        )
        .withColumn("level", zeroifnull(avg(recent_count).over(type_window)))
        .withColumn("forecast", col("level") * coalesce(seasonality, lit(1)))
        .withColumn(
            "week_before",
            lag(training_count, HOURS_PER_WEEK).over(type_window.orderBy(hour)),
        )
        .filter(training_count.isNull())
        .select(*counts.columns, "forecast", "week_before")
    )


def compute_squared_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and for the previous-week baseline."""
    prediction_cols = {
        "squared_error": "forecast",
        "baseline_squared_error": "week_before",
    }
    errors = (
        F.sum((col(prediction_cols[name]) - col("actual")) ** 2).alias(name)
        for name in prediction_cols
    )
    return forecast.agg(*errors).first().asDict()


def rank_anomalies(events: DataFrame) -> DataFrame:
    """Rank every observed (IP address, event type, hour) by descending anomaly score.

    `expected` is estimated from the IP's other hours. `score` is the Poisson log-likelihood ratio
    of the excess, so `exp(-score)` bounds the upper-tail probability. `is_anomaly` applies a
    Bonferroni correction for the number of hourly counts tested.
    """
    hourly_counts, site_metrics = materialize_with_metrics(
        with_json_fields(get_latest_versions(events, "event_id"), "details", ["ip"])
        .filter(all_not_null("ip", "event_type", "event_time"))
        .groupBy("ip", "event_type", hour_of("event_time").alias("hour_start"))
        .agg(count("*").alias("events")),
        cells=count("*"),
        events=F.sum("events"),
        days=size(collect_set(to_date("hour_start"))),
    )
    observed = col("events")
    expected = col("expected")
    log_likelihood_ratio = observed * ln(observed / expected) - observed + expected
    scored = (
        _add_expected_counts(hourly_counts, site_metrics)
        .withColumn(
            "score", when(observed > expected, log_likelihood_ratio).otherwise(0.0)
        )
        .withColumn("highest_first", -col("score"))
    )
    threshold = math.log(max(site_metrics.cells, 1) / FALSE_ALARM_RATE)
    ranked = with_row_number(
        scored, ["highest_first", "ip", "event_type", "hour_start"], "rank_no"
    )
    return ranked.drop("highest_first").withColumn(
        "is_anomaly", col("score") > threshold
    )


def _add_expected_counts(hourly_counts: DataFrame, site_metrics: Row) -> DataFrame:
    """Add a leave-one-out estimate of the expected event count for each active hour of an IP.

    High-volume IPs follow their own daily rate, scaled by the site-wide hourly distribution.
    Low-volume IPs follow their mean burst size, smoothed with the site-wide mean as one
    pseudo-observation.
    """
    ip_totals = materialize(
        hourly_counts.groupBy("ip", "event_type").agg(
            F.sum("events").alias("in_all_hours"), count("*").alias("active_hours")
        )
    )
    hour = F.hour("hour_start").alias("hour")
    hourly_shares = hourly_counts.groupBy(hour).agg(
        (F.sum("events") / site_metrics.events).alias("share")
    )
    other_hours_count = col("in_all_hours") - col("events")
    rate_estimate = other_hours_count / site_metrics.days * col("share")
    burst_estimate = (
        other_hours_count + lit(site_metrics.events) / site_metrics.cells
    ) / col("active_hours")
    return (
        hourly_counts.select("*", hour)
        .join(ip_totals, ["ip", "event_type"])
        .join(broadcast(hourly_shares), "hour")
        .select(
            *hourly_counts.columns,
            greatest(rate_estimate, burst_estimate).alias("expected")
        )
    )


def _count_hourly_events(
    events: DataFrame,
    event_types: Sequence[str],
    first_hour: datetime,
    last_hour: datetime,
) -> DataFrame:
    """Count events per type and hour as `actual`, filling hours without events with zero."""
    hours = sequence(
        timestamp(first_hour), timestamp(last_hour), lit(timedelta(hours=1))
    )
    types_df = from_rows(
        events.sparkSession, [[name] for name in event_types], "event_type STRING"
    )
    time_spine = types_df.withColumn("hour_start", explode(hours))
    counts = (
        get_latest_versions(events, "event_id")
        .groupBy("event_type", hour_of("event_time").alias("hour_start"))
        .agg(count("*").alias("actual"))
    )
    return time_spine.join(counts, time_spine.columns, "left").fillna(0, "actual")
