"""Build aggregate views by full computation, atomic multi-view refresh or incremental refresh."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when, zeroifnull

from tidewell.functions.columns import any_of, alias_columns
from tidewell.operators.frames import join_null_safe, union_all
from tidewell.operators.versions import newest
from tidewell.plans.views import MEMBER_COUNT, VIEWS, ViewPlan
from tidewell.replication.load import StagedLoad, version_rank
from tidewell.replication.shaping import accepted_rows
from tidewell.storage.store import ROWS, Store

log = logging.getLogger(__name__)


def from_documents(view: ViewPlan, documents: DataFrame) -> DataFrame:
    """Compute the view directly from `documents`, as if they had all been loaded in one run.

    Aggregation inputs are computed first, so the source arrays and text fields are never shuffled.
    """
    plan = view.table
    rows = accepted_rows(plan, documents).withColumns(view.summands())
    return _compute_metrics(
        view, _aggregate_sums(view, newest(rows, plan.keys, plan.version))
    )


def from_table(view: ViewPlan, table: Store) -> DataFrame:
    """Compute the view from a stored table."""
    return _compute_metrics(
        view, _aggregate_sums(view, table[ROWS].read(**view.summands()))
    )


def refresh(
    spark: SparkSession,
    path: str,
    build_view: Callable[[ViewPlan], DataFrame],
    views: Sequence[ViewPlan] = VIEWS,
) -> None:
    """Rebuild all views and publish them atomically. On failure, readers still see the old ones."""
    store = Store(spark, path)
    for view in views:
        store.overwrite(view.name, build_view(view))
    store.publish()
    log.info("refreshed %s", ", ".join(view.name for view in views))


def refresh_incrementally(
    view: ViewPlan, table: Store, staged: StagedLoad
) -> DataFrame:
    """Apply a staged load to a materialized view stored alongside its table.

    Replaced rows are retracted from their old groups and new rows are added, so only affected
    groups are written. They are published atomically with the load. A view that has missed a load
    is rebuilt first. Returns the view rows changed by this load, with `change_kind` set to insert,
    update or delete.
    """
    checkpoint_key = f"{view.name}_run_no"
    deltas = _compute_deltas(view, staged)
    is_stale = table.state.get(checkpoint_key, 0) != staged.report.run_no - 1
    if is_stale:
        table.drop(view.name)
    table.declare(view.name, deltas.schema, keys=view.groups)
    if is_stale:
        table.append(
            view.name, _aggregate_sums(view, staged.before.read(**view.summands()))
        )
    table.state[checkpoint_key] = staged.report.run_no

    types = {name: dtype for name, dtype in deltas.dtypes if name not in view.groups}
    old_sums = table[view.name].read().select(*view.groups, struct(*types).alias("old"))
    new_sums = {
        name: (zeroifnull(f"old.{name}") + col(name)).cast(dtype)
        for name, dtype in types.items()
    }
    change_kind = (
        when(zeroifnull(f"old.{MEMBER_COUNT}") == 0, "insert")
        .when(new_sums[MEMBER_COUNT] == 0, "delete")
        .otherwise("update")
    )
    changed_groups = join_null_safe(deltas, old_sums, view.groups, "left").select(
        *view.groups, change_kind.alias("change_kind"), *alias_columns(new_sums)
    )
    return _compute_metrics(
        view, table.append(view.name, changed_groups), "change_kind"
    )


def rebuild_incremental_view(view: ViewPlan, table: Store) -> None:
    """Recompute the table's materialized view, if it exists, after rows have been deleted."""
    if view.name in table:
        table.rewrite(
            view.name, _aggregate_sums(view, table[ROWS].read(**view.summands()))
        )


def read_incremental_view(view: ViewPlan, table: Store) -> DataFrame:
    """Read a materialized view maintained by `refresh_incrementally`."""
    return _compute_metrics(view, table[view.name].read().filter(col(MEMBER_COUNT) > 0))


def _compute_deltas(view: ViewPlan, staged: StagedLoad) -> DataFrame:
    """Compute a load's net change to each group's sums, omitting unchanged groups."""
    keys, summands = view.table.keys, view.summands()
    columns = [
        *keys,
        struct(*view.groups, *alias_columns(summands)).alias("share"),
        version_rank(staged.before).alias("rank"),
    ]
    incoming = staged.rows.read().select(columns)
    existing = staged.before.read_unmerged().select(columns)
    matched = join_null_safe(existing, incoming.select(*keys), keys, "left_semi")
    is_retracted = col("side") == "old"
    signed = {
        name: when(is_retracted, -col(name)).otherwise(col(name)) for name in summands
    }
    row_deltas = (
        union_all([matched.withColumn("stored_rank", col("rank")), incoming])
        .groupBy(*keys)
        .agg(
            max_by("share", "stored_rank").alias("old"),
            max_by("share", "rank").alias("new"),
        )
        .unpivot([], ["old", "new"], "side", "share")
        .filter(isnotnull("share"))
        .select("side", "share.*")
        .withColumns(signed)
    )
    return _aggregate_sums(view, row_deltas).filter(
        any_of(col(name) != 0 for name in summands)
    )


def _aggregate_sums(view: ViewPlan, rows: DataFrame) -> DataFrame:
    return rows.groupBy(*view.groups).agg(
        *(F.sum(name).alias(name) for name in view.summands())
    )


def _compute_metrics(view: ViewPlan, sums: DataFrame, *passthrough: str) -> DataFrame:
    return sums.select(*view.groups, *passthrough, *alias_columns(view.figures()))
