"""Reconciliation: backfill missed documents and reprocess corrected ones from the quarantine."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from tidewell.operators.frames import join_null_safe, union_all
from tidewell.plans.table import TablePlan
from tidewell.replication.load import StagedLoad, version_rank, stage, stage_rows
from tidewell.replication.shaping import FAULT, QUARANTINE, accepted_rows
from tidewell.replication.tombstones import apply_tombstones
from tidewell.storage.store import ROWS, Store

log = logging.getLogger(__name__)


def find_discrepancies(
    plan: TablePlan, documents: DataFrame, table: Store
) -> DataFrame:
    """Return the latest source row for each key that is missing or different in the table.

    Each row also has `problem` (missing or stale), `table_modified` (the stored change timestamp)
    and `changed_columns` (the names of the columns that differ). A single aggregation deduplicates
    and matches both sides, so each is shuffled at most once.
    """
    row = struct(*plan.stored_columns)
    source_rows = accepted_rows(plan, documents).select(
        *plan.keys, row.alias("source"), struct(*plan.version).alias("source_rank")
    )
    stored_columns = [
        *plan.keys,
        row.alias("stored"),
        version_rank(table[ROWS]).alias("stored_rank"),
    ]
    stored_rows = table[ROWS].read_unmerged().select(stored_columns)

    is_missing = isnull("stored")
    value_cols = sorted(set(plan.columns) - set(plan.keys))
    diffs = (
        when(~equal_null(f"source.{name}", f"stored.{name}"), name)
        for name in value_cols
    )
    changed_columns = concat_ws(",", *diffs)
    discrepancies = (
        union_all([source_rows, stored_rows])
        .groupBy(*plan.keys)
        .agg(
            max_by("source", "source_rank").alias("source"),
            max_by("stored", "stored_rank").alias("stored"),
        )
        .filter(isnotnull("source") & (is_missing | (changed_columns != "")))
        .select(
            "source.*",
            when(is_missing, "missing").otherwise("stale").alias("problem"),
            col(f"stored.{plan.changed_at}").alias("table_modified"),
            when(~is_missing, changed_columns).alias("changed_columns"),
        )
    )
    return apply_tombstones(discrepancies, table)


def repair(plan: TablePlan, documents: DataFrame, path: str) -> DataFrame:
    """Upsert and return the rows from `find_discrepancies`, verifying that none remain.

    `documents` must not change during the repair, so filter a live collection with a cutoff on
    `stored_at`.
    """
    table = Store(documents.sparkSession, path)
    discrepancies = stage_rows(plan, find_discrepancies(plan, documents, table), table)
    if find_discrepancies(plan, documents, table).count():
        raise RuntimeError(
            f"{plan.name} still differs from its source, which must have changed"
        )
    table.publish()
    log.info("%s now matches its source", plan.name)
    return discrepancies


def reload_quarantine(
    spark: SparkSession,
    plan: TablePlan,
    path: str,
    apply_fixes: Callable[[DataFrame], DataFrame],
) -> StagedLoad:
    """Run `apply_fixes` on a table's quarantined documents and load those that are now valid.

    A corrected document never replaces a newer version of its key. Documents that are still invalid
    remain in the quarantine, deduplicated and with the fixes applied.
    """
    table = Store(spark, path)
    corrected = apply_fixes(table[QUARANTINE].read().select(f"{FAULT}.document.*"))
    keys = accepted_rows(plan, corrected).select(*plan.keys)
    existing = join_null_safe(
        table[ROWS].read_unmerged(), keys.distinct(), plan.keys, "left_semi"
    )
    table.drop(QUARANTINE)
    staged = stage(plan, corrected, table, newer_than=existing)
    table.publish()
    log.info("%s", staged.report)
    return staged
