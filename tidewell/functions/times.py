"""Arithmetic on `timestamp_ntz` columns. Results are independent of the session time zone."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    instr,
    lit,
    make_dt_interval,
    rpad,
    timestamp_add,
    timestamp_micros,
    to_date,
    translate,
    trunc,
    unix_micros,
    when,
)

from tidewell.functions.columns import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)


def timestamp(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal. `lit` would use the local zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as a decimal, so that sums are exact and independent of row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def micros_since(origin: date, time: ColumnOrName) -> Column:
    """Return the microseconds elapsed since `origin` as a 64-bit integer."""
    return (seconds_between(timestamp(origin), time) * 1_000_000).cast("bigint")


def time_bucket_index(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket that contains the timestamp."""
    bucket_seconds = Decimal(f"{bucket_size.total_seconds():f}")
    return floor(seconds_between(timestamp(EPOCH), time) / bucket_seconds)


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert via the session time zone."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_date(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(time), "month")


def as_instant(time: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to the time zone-aware type that watermarks require."""
    return timestamp_micros(micros_since(EPOCH, time))


def as_wall_time(instant: ColumnOrName) -> Column:
    """Convert a time zone-aware timestamp to a UTC `timestamp_ntz`, reversing `as_instant`."""
    return timestamp_add("MICROSECOND", unix_micros(instant), timestamp(EPOCH))


def iso_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, or none if the fraction is zero.

    `date_format` would convert via the session time zone and shift timestamps in a DST gap.
    """
    text = translate(as_column(time).cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )
