"""Point-in-interval lookups that avoid enumerating point-interval pairs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    struct,
    when,
)

from tidewell.functions.columns import is_true
from tidewell.functions.times import micros_since
from tidewell.operators.frames import union_all
from tidewell.operators.ordered import max_before, min_before, with_running
from tidewell.storage.scratch import materialize, materialize_with_metrics


def best_covering_interval(
    points: DataFrame, intervals: DataFrame, key: str, point_id: str
) -> DataFrame:
    """Return each point's minimum `choice` among the intervals of its key that contain it.

    `points` has `key`, `point_id` and `time`; `intervals` has `key`, `start` and `end` (both
    inclusive) and `choice`. The result has `point_id`, `time` and `choice`, which is null if no
    interval covers the point.

    A single sweep-line pass resolves most points: either the best interval started so far is still
    open, or all have ended. Only the remaining points need an interval tree search.
    """
    valid_intervals = intervals.filter(isnotnull(key) & (col("start") <= col("end")))
    start_events = valid_intervals.select(
        key,
        col("start").alias("time"),
        "end",
        struct("choice", "end").alias("interval"),
    )
    # Intervals have a null point id, so they sort before points with the same time.
    timeline = with_running(
        union_all([start_events, points.select(key, point_id, "time")]),
        [key],
        ["time", point_id, "interval"],
        best=min_before("interval"),
        last_end=max_before("end"),
    )
    time = col("time")
    is_point = isnotnull(point_id)
    is_best_open = col("best.end") >= time
    choice = coalesce("interval.choice", when(is_best_open, col("best.choice")))
    is_unresolved = is_true(is_point & ~is_best_open & (col("last_end") >= time))
    sweep_result, (unresolved_count,) = materialize_with_metrics(
        timeline.select(
            key,
            point_id,
            "time",
            "end",
            choice.alias("choice"),
            is_unresolved.alias("is_unsettled"),
        ),
        unsettled_count=count_if("is_unsettled"),
    )

    resolved = sweep_result.filter(is_point & ~col("is_unsettled")).select(
        point_id, "time", "choice"
    )
    if not unresolved_count:
        return resolved
    unresolved = sweep_result.filter("is_unsettled")
    candidate_intervals = sweep_result.filter(~is_point).withColumnRenamed(
        "time", "start"
    )
    return resolved.unionByName(_search(unresolved, candidate_intervals, key, point_id))


def _search(
    points: DataFrame, intervals: DataFrame, key: str, point_id: str
) -> DataFrame:
    """Find the minimum `choice` for points known to be covered, using a centred interval tree.

    The time axis is bisected recursively, and each interval is assigned to the first level that
    separates its endpoints. There it covers a suffix of one block and a prefix of the next, so a
    running minimum towards the split point finds the best covering interval. Each point probes one
    block per level used by its key, and a key has at most 64 levels.
    """
    highest_differing_bit = length(F.bin(col("start").bitwiseXOR(col("end")))) - 1
    tree_intervals = intervals.select(
        key, "choice", _to_ticks("start").alias("start"), _to_ticks("end").alias("end")
    ).withColumn("level", highest_differing_bit)
    levels_by_key = materialize(
        union_all([tree_intervals.select(key, "level"), points.select(key, point_id)])
        .groupBy(key)
        .agg(collect_set("level").alias("levels"), count(point_id).alias("points"))
        .filter(col("points") > 0)
    )
    endpoints = tree_intervals.join(levels_by_key, key, "left_semi").select(
        key, "level", "choice", explode(array("start", "end")).alias("tick")
    )
    probes = points.join(levels_by_key, key).select(
        key,
        point_id,
        "time",
        _to_ticks("time").alias("tick"),
        explode("levels").alias("level"),
    )
    tick_towards_split = when(col("block") % 2 == 0, col("tick")).otherwise(
        -col("tick")
    )
    block_events = (
        union_all([endpoints, probes])
        .withColumn("block", call_function("shiftright", "tick", "level"))
        .withColumn("tick", tick_towards_split)
    )
    order = ["tick", point_id, "choice"]
    return (
        with_running(
            block_events, [key, "level", "block"], order, best=min_before("choice")
        )
        .filter(isnotnull(point_id) & isnotnull("best"))
        .groupBy(point_id, "time")
        .agg(F.min("best").alias("choice"))
    )


def _to_ticks(time_col: str) -> Column:
    """Convert a timestamp to microseconds since `date.min`, so the result is never negative."""
    return micros_since(date.min, time_col)
