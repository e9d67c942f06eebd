"""Streaming views of the event log. Duplicate events are counted once.

By default, visit tracking and purchase matching accept arbitrarily late events, so their state
never expires. `max_delay` sets a watermark that expires state; events behind it may be dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    window,
    xxhash64,
)

from tidewell.functions.times import as_instant, as_wall_time, time_bucket_index
from tidewell.operators.chunks import deduplicate_within_chunks
from tidewell.operators.parsing import with_json_fields
from tidewell.operators.versions import get_all_versions
from tidewell.storage.store import ROWS, Store
from tidewell.streaming.sinks import (
    append_available_now,
    run_available_now,
    build_file_sink,
    build_upsert_sink,
)

# An inactivity gap longer than this ends a visit.
VISIT_TIMEOUT = timedelta(minutes=30)


def count_in_windows(
    events: DataFrame, path: str, tolerance: timedelta = timedelta(hours=24)
) -> None:
    """Maintain event counts per type in one-hour windows that slide every 15 minutes.

    Rows whose `stored_at` is more than `tolerance` from their event time go to `path/set_aside`.
    The rest may be up to `tolerance` early or late, so for batches in `stored_at` order, a
    watermark of just over twice the tolerance bounds the state without dropping any events.
    """
    keyed_events = get_all_versions(events, "event_id", "event_time")
    is_on_time = F.abs(col("stored_at") - col("event_time")) <= tolerance
    counts = (
        _deduplicate_events(
            keyed_events.filter(is_on_time), 2 * tolerance + timedelta(seconds=1)
        )
        .groupBy(window("instant", "1 hour", "15 minutes"), "event_type")
        .agg(count("*").alias("event_count"))
        .select(
            as_wall_time("window.start").alias("window_start"),
            "event_type",
            "event_count",
        )
    )
    run_available_now(
        events.sparkSession,
        build_upsert_sink(counts, path, ["window_start", "event_type"]),
        build_file_sink(
            keyed_events.filter(~is_on_time),
            f"{path}/set_aside",
            f"{path}/set_aside_checkpoint",
        ),
    )


def track_visits(
    events: DataFrame, path: str, max_delay: timedelta | None = None
) -> None:
    """Maintain event aggregates per IP address and `VISIT_TIMEOUT` time slot, for `read_visits`.

    No gap within a slot is long enough to end a visit. A late event therefore updates one row, and
    a hot IP address is spread across slots, whereas a session window would send it to one task.
    """
    slot_stats = (
        _deduplicate_events(_filter_valid_events(events), max_delay, "ip")
        .groupBy("ip", window("instant", _format_duration(VISIT_TIMEOUT)))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("events"),
            count_if(col("event_type") == "purchase").alias("purchases"),
        )
        .withColumn("slot", as_wall_time("window.start"))
        .drop("window")
    )
    run_available_now(
        events.sparkSession, build_upsert_sink(slot_stats, path, ["ip", "slot"])
    )


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Sessionize the slot aggregates into visits per IP address, including open visits."""
    # Each IP address has one row per slot, so the time range bounds the window partition size.
    ip_window = Window.partitionBy("ip").orderBy("slot")
    inactivity_gap = col("first_time") - lag("last_time").over(ip_window)
    slot_stats = Store(spark, path)[ROWS].read()
    return (
        slot_stats.withColumn("is_new", inactivity_gap > VISIT_TIMEOUT)
        .withColumn("visit_no", count_if("is_new").over(ip_window))
        .groupBy("ip", "visit_no")
        .agg(
            F.min("first_time").alias("visit_start"),
            F.max("last_time").alias("visit_end"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("visit_no")
    )


def match_purchases(
    events: DataFrame,
    path: str,
    lookback: timedelta = timedelta(hours=1),
    max_delay: timedelta | None = None,
    num_salts: int = 8,
) -> DataFrame:
    """Join purchases to prior logins from the same IP address within `lookback`.

    Appends new matches to `path` and returns all matches so far.

    The streams are joined on IP address and time slot, so a purchase is compared with logins from
    only two slots. A micro-batch may span a single slot, so purchases are also salted across
    `num_salts` keys, with logins replicated to each. `lookback` and `num_salts` must not change
    for an existing checkpoint.
    """

    def build_join_side(event_type: str) -> DataFrame:
        valid_events = _filter_valid_events(
            events.filter(col("event_type") == event_type)
        )
        return _deduplicate_events(valid_events, max_delay, "ip").select(
            "ip",
            time_bucket_index("event_time", lookback).alias("slot"),
            col("event_id").alias(f"{event_type}_id"),
            col("event_time").alias(f"{event_type}_time"),
            col("instant").alias(event_type),
        )

    logins = build_join_side("login").withColumn(
        "slot", explode(array("slot", col("slot") + 1))
    )
    logins = logins.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    salt = pmod(xxhash64("purchase_id", "purchase_time"), lit(num_salts)).cast("int")
    purchases = build_join_side("purchase").withColumn("salt", salt)
    is_in_lookback = col("login").between(col("purchase") - lookback, col("purchase"))
    matches = purchases.join(logins, ["ip", "slot", "salt"]).filter(is_in_lookback)
    return append_available_now(matches.drop("slot", "salt", "login", "purchase"), path)


def _filter_valid_events(events: DataFrame) -> DataFrame:
    """Extract `ip` from `details` and keep events that have an ID, an event time and an `ip`."""
    keyed_events = get_all_versions(events, "event_id", "event_time")
    return with_json_fields(keyed_events, "details", ["ip"]).filter(isnotnull("ip"))


def _deduplicate_events(
    events: DataFrame, max_delay: timedelta | None, *extra_keys: str
) -> DataFrame:
    """Deduplicate events and add `instant`, the event-time column used for watermarking."""
    keys = ["event_id", "event_time", "event_type", *extra_keys]
    df = deduplicate_within_chunks(events.select(keys), keys).withColumn(
        "instant", as_instant("event_time")
    )
    if max_delay is not None:
        df = df.withWatermark("instant", _format_duration(max_delay))
    return df.dropDuplicates()


def _format_duration(duration: timedelta) -> str:
    return f"{duration.total_seconds():f} seconds"
