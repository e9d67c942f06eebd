"""Audits of late-arriving documents, which appear after the high-water mark has passed them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    stack,
    struct,
    when,
)

from tidewell.functions.times import hour_of, seconds_between, timestamp
from tidewell.operators.frames import union_labelled
from tidewell.replication.audits import fill_missing_collections
from tidewell.sources.document_store import Collections, require_populated_column
from tidewell.storage.scratch import materialize


def audit_high_water_marks(
    collections: Collections, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Report each table's high-water mark and pending and missed document counts per cutoff.

    Assumes everything stored before the cutoff has been loaded. `waiting` documents are above the
    high-water mark and will load next. `passed_over` documents arrived after the cutoff with a
    modification time at or below the mark, and will never load. Two scans cover all cutoffs.
    """
    changed_at = col("last_modified")
    mark_exprs, count_exprs, stack_args = [], [], []
    for i, cutoff in enumerate(map(timestamp, cutoffs)):
        is_loaded = col("stored_at") < cutoff
        mark = col(f"mark_{i}")
        mark_exprs.append(F.max(when(is_loaded, changed_at)).alias(f"mark_{i}"))
        count_exprs.append(
            count_if(mark.isNull() | (changed_at > mark)).alias(f"waiting_{i}")
        )
        count_exprs.append(
            count_if(~is_loaded & (changed_at <= mark)).alias(f"passed_over_{i}")
        )
        stack_args += [cutoff, mark, f"waiting_{i}", f"passed_over_{i}"]

    change_times = _change_times(collections)
    high_water_marks = change_times.groupBy("source_table").agg(*mark_exprs)
    metrics = (
        change_times.join(broadcast(high_water_marks), "source_table")
        .groupBy(high_water_marks.columns)
        .agg(*count_exprs)
    )
    per_cutoff = stack(lit(len(cutoffs)), *stack_args)
    return fill_missing_collections(collections, metrics).select(
        "source_table",
        per_cutoff.alias("cutoff", "high_water_mark", "waiting", "passed_over"),
    )


def find_late_documents(collections: Collections) -> DataFrame:
    """Find documents that hourly loads miss because they arrive at or below the high-water mark."""
    behind_seconds = col("behind_seconds")
    late_documents = _with_hourly_marks(collections).filter(behind_seconds >= 0)
    return late_documents.select(
        "source_table",
        "doc_id",
        "last_modified",
        "high_water_mark",
        behind_seconds.cast("double"),
    )


def count_missed(collections: Collections, lookback_hours: Sequence[int]) -> DataFrame:
    """Count the documents that hourly loads would still miss, per collection and lookback."""

    def count_for_lookback(hours: int) -> Column:
        missed = count_if(col("behind_seconds") >= 3600 * hours)
        return struct(lit(hours).alias("lookback_hours"), missed.alias("missed"))

    missed_counts = array(*map(count_for_lookback, lookback_hours))
    return (
        _with_hourly_marks(collections)
        .groupBy("source_table")
        .agg(count("*").alias("documents"), missed_counts.alias("outcomes"))
        .select("source_table", inline("outcomes"), "documents")
        .withColumn("missed_share", col("missed") / col("documents"))
    )


def find_clock_skew_misses(collections: Collections) -> DataFrame:
    """Find documents that hourly loads miss only because clock skew raised the high-water mark.

    These are at or below the actual high-water mark but above `sound_mark`, which excludes
    documents timestamped after their own arrival. `set_by_doc_id` identifies the earliest stored
    document whose modification time equals the high-water mark.
    """
    is_above_unskewed_mark = isnull("sound_mark") | (
        col("last_modified") > col("sound_mark")
    )
    documents = _with_hourly_marks(collections, "sound_mark", "set_by_doc_id")
    return documents.filter(
        (col("behind_seconds") >= 0) & is_above_unskewed_mark
    ).select(
        "source_table",
        "doc_id",
        "last_modified",
        "sound_mark",
        "high_water_mark",
        "set_by_doc_id",
    )


def estimate_storage_lag(
    collections: Collections,
    per_milles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of the lag between a document's modification and arrival times.

    Uses a mergeable sketch with a rank error of `1 / accuracy`.
    """
    lag = seconds_between("last_modified", "stored_at").cast("double")
    quantiles = percentile_approx(
        lag, [per_mille / 1000 for per_mille in per_milles], accuracy
    )
    return (
        _change_times(collections)
        .groupBy("source_table")
        .agg(count("*").alias("documents"), quantiles.alias("lag_seconds"))
        .withColumn("per_mille", lit(list(per_milles)))
        .select(
            "source_table", "documents", inline(arrays_zip("per_mille", "lag_seconds"))
        )
        .select("source_table", "per_mille", "documents", "lag_seconds")
    )


def _change_times(collections: Collections) -> DataFrame:
    for documents in collections.values():
        require_populated_column(documents, "stored_at")
    change_times = {
        name: documents.select("doc_id", "last_modified", "stored_at")
        for name, documents in collections.items()
    }
    return union_labelled(change_times, "source_table").filter(
        isnotnull("last_modified")
    )


def _with_hourly_marks(collections: Collections, *extra_columns: str) -> DataFrame:
    """Join each document to the high-water mark at its arrival, assuming loads run on the hour.

    `extra_columns` may include `sound_mark` and `set_by_doc_id`.
    """
    change_times = _change_times(collections).withColumn("hour", hour_of("stored_at"))
    # The window runs over hourly aggregates, not individual documents.
    hourly_window = Window.partitionBy("source_table").orderBy("hour")
    preceding_hours = hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    changed_at = col("last_modified")
    stored_at = col("stored_at")
    # Taking the max breaks modification time ties by earliest arrival, then lowest `doc_id`.
    sort_key = struct(
        changed_at,
        seconds_between(stored_at, changed_at),
        bitwise_not("doc_id"),
        "doc_id",
    )
    high_water_marks = (
        change_times.groupBy("source_table", "hour")
        .agg(
            F.max(changed_at).alias("newest"),
            F.max(when(changed_at <= stored_at, changed_at)).alias("newest_sound"),
            F.max(sort_key).alias("setter"),
        )
        .select(
            "source_table",
            "hour",
            F.max("newest").over(preceding_hours).alias("high_water_mark"),
            F.max("newest_sound").over(preceding_hours).alias("sound_mark"),
            F.max("setter").over(preceding_hours)["doc_id"].alias("set_by_doc_id"),
        )
        .select("source_table", "hour", "high_water_mark", *extra_columns)
    )
    return change_times.join(
        materialize(high_water_marks), ["source_table", "hour"]
    ).withColumn("behind_seconds", seconds_between("last_modified", "high_water_mark"))
