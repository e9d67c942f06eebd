"""Temporal joins that scale with input size rather than the number of row pairs per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidewell.functions.columns import all_not_null, is_true, alias_columns
from tidewell.functions.times import time_bucket_index
from tidewell.operators.frames import union_all
from tidewell.operators.ordered import last_before, with_running
from tidewell.storage.scratch import materialize


def join_as_of(
    probes: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each probe row to its key's latest fact at or before its time, as the struct `match`.

    Both sides have the columns `keys` and `time_col`, which should uniquely identify a fact. Null
    keys and timestamps never match.
    """
    payload = struct(*(name for name in facts.columns if name not in keys))
    valid_facts = facts.filter(all_not_null(*keys, time_col)).select(
        *keys, time_col, payload.alias("_fact")
    )
    # `_spread` salts the probes so a hot key and timestamp can span several slices. It is null for
    # facts, so they sort before probes with the same timestamp.
    timeline = union_all(
        [probes.withColumn("_spread", xxhash64(*probes.columns)), valid_facts]
    )
    matched = with_running(
        timeline, keys, [time_col, "_spread"], _nearest=last_before("_fact")
    )
    match = when(isnotnull(time_col), col("_nearest"))
    return matched.filter(isnull("_fact")).select(*probes.columns, match.alias("match"))


def flag_followed(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: timedelta,
) -> DataFrame:
    """Add `is_followed`: whether a probe at time t has a fact with its key in [t, t + `within`).

    With time buckets of length `within`, only the last fact in the probe's bucket and the first in
    the next need checking. Each probe joins to at most one row, however many facts its key has.
    """
    bucket = time_bucket_index(time_col, within)
    current_bucket = struct(bucket.alias("_slot"), lit(True).alias("_is_own"))
    previous_bucket = struct((bucket - 1).alias("_slot"), lit(False).alias("_is_own"))
    bucket_bounds = materialize(
        facts.filter(all_not_null(*keys, time_col))
        .select(*keys, time_col, inline(array(current_bucket, previous_bucket)))
        .groupBy(*keys, "_slot")
        .agg(
            F.max(when(col("_is_own"), col(time_col))).alias("_last"),
            F.min(when(~col("_is_own"), col(time_col))).alias("_next"),
        )
    )
    is_followed = is_true(
        (col("_last") >= col(time_col)) | (col("_next") - col(time_col) < within)
    )
    matched = probes.withColumn("_slot", bucket).join(
        bucket_bounds, [*keys, "_slot"], "left"
    )
    return matched.select(*probes.columns, is_followed.alias("is_followed"))


def explode_date_ranges(
    date_ranges: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per range and emit a row for each `day` from `first_day` to `last_day`.

    Ranges with the same keys and endpoints are aggregated first, so the number of rows to explode
    per key is bounded by the number of distinct date pairs.
    """
    return (
        date_ranges.filter(col("first_day") <= col("last_day"))
        .groupBy(*keys, "first_day", "last_day")
        .agg(*alias_columns(aggregates))
        .withColumn("day", explode(sequence("first_day", "last_day")))
    )
