"""Running aggregates and row numbers for keys that are too large for one task.

A window sends all rows of a key to one task. These operators first range-partition the rows into
evenly sized slices. The window runs within each slice, and results for a key that spans several
slices are combined using one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    histogram_numeric,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidewell.functions.columns import ColumnOrName
from tidewell.operators.frames import join_null_safe
from tidewell.storage.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    materialize_with_metrics,
)

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33

_MAX_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over other rows with the same key. Create one with the functions below.

    Attributes:
        column: The input column.
        gather: The window function applied to a column, both within a slice and across slices.
        summarise: The partial aggregate of a key's rows in one slice, given their sort key.
        combine: Merges the result within a slice with the value carried from other slices.
    """

    column: str
    gather: Callable[[str, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(column: str) -> RunningAggregate:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return _aggregate_before(
        column, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def max_before(column: str) -> RunningAggregate:
    """Return the maximum over all preceding rows."""
    return _aggregate_before(column, F.max, greatest)


def min_before(column: str) -> RunningAggregate:
    """Return the minimum over all preceding rows."""
    return _aggregate_before(column, F.min, least)


def last_before(column: str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return _nearest(column, "lag", max_by)


def first_after(column: str) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return _nearest(column, "lead", min_by)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **results: RunningAggregate,
) -> DataFrame:
    """Add one column per entry of `results`, partitioned by `keys` in ascending `order`.

    Without keys, the whole input is one sequence. Rows that tie on `order` are ordered arbitrarily
    and are never split across slices, so end `order` with a tiebreaker column.
    """
    range_partitioned = (
        rows.withColumn("_group", xxhash64(lit(0), *keys))
        .repartitionByRange("_group", *order)
        .withColumn("_slice", spark_partition_id())
    )
    # Range boundaries are sampled, so materialize to give every downstream read the same slices.
    sliced, (last_slice,) = materialize_with_metrics(
        range_partitioned, last_slice=F.max("_slice")
    )
    partition_keys = ["_slice", *keys]
    if last_slice:
        carry_values = broadcast(_compute_carry_values(sliced, keys, order, results))
        partitioned_by_slice = sliced.repartitionById(last_slice + 1, "_slice")
        sliced = join_null_safe(
            partitioned_by_slice, carry_values, partition_keys, "left"
        )

    window = Window.partitionBy(*partition_keys).orderBy(*order)
    columns = []
    for name, aggregate in results.items():
        carry = col(f"_carried_{name}") if last_slice else lit(None)
        value = aggregate.combine(aggregate.gather(aggregate.column, window), carry)
        columns.append(value.alias(name))
    return sliced.select(*rows.columns, *columns)


def with_row_number(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    task_per_slice: bool = True,
) -> DataFrame:
    """Add a global 1-based row number in ascending `order`, without a single-partition window.

    The number is the row's position in its slice plus the sizes of all preceding slices.
    `task_per_slice` costs a second shuffle, which is unnecessary if the result is only written out.
    """
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    indexed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_slice": spark_partition_id(), "_place": row_index})
    )
    # A histogram merges values only once it runs out of bins, so these counts are exact.
    histogram = histogram_numeric("_slice", lit(_MAX_PARTITIONS)).alias("sizes")
    observation = Observation()
    sliced = materialize(
        indexed.observe(observation, histogram), HIGH_COMPRESSION_CODEC
    )
    slice_sizes = {
        int(slice_id): int(size) for slice_id, size in observation.get["sizes"] or []
    }
    last_slice = max(slice_sizes, default=0)
    offsets = list(
        accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(last_slice)), initial=1
        )
    )
    if task_per_slice and last_slice:
        sliced = sliced.repartitionById(last_slice + 1, "_slice").sortWithinPartitions(
            "_place"
        )
    row_number = lit(offsets)[col("_slice")] + col("_place")
    return sliced.select(row_number.alias(name), *rows.columns)


def _aggregate_before(
    column: str, aggregate: Callable, combine: Callable
) -> RunningAggregate:
    def apply_window(name: str, window: WindowSpec) -> Column:
        return aggregate(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return RunningAggregate(column, apply_window, lambda _: aggregate(column), combine)


def _nearest(
    column: str, offset_function: str, aggregate_by: Callable
) -> RunningAggregate:
    def apply_window(name: str, window: WindowSpec) -> Column:
        # PySpark's `lag` and `lead` cannot skip nulls, but the Spark SQL versions can.
        return expr(f"{offset_function}(`{name}`) IGNORE NULLS").over(window)

    def summarise(sort_key: Column) -> Column:
        return aggregate_by(column, when(isnotnull(column), sort_key))

    return RunningAggregate(column, apply_window, summarise, coalesce)


def _compute_carry_values(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    results: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the values carried into each slice from the same key's rows in other slices.

    Only the first and last key of a slice can span other slices, so the result has at most two
    rows per slice, regardless of data size.
    """
    boundaries = sliced.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_edges")
    )
    sort_key = struct(*order)
    window = Window.partitionBy("_group", *keys).orderBy("_slice")
    summaries, carry_columns = [], []
    for name, aggregate in results.items():
        summaries.append(aggregate.summarise(sort_key).alias(name))
        carry_columns.append(aggregate.gather(name, window).alias(f"_carried_{name}"))
    return (
        sliced.join(broadcast(boundaries), "_slice")
        .filter(array_contains("_edges", col("_group")))
        .groupBy("_slice", "_group", *keys)
        .agg(*summaries)
        .select("_slice", *keys, *carry_columns)
    )
