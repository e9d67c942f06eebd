"""Incremental load of one table: validate documents, deduplicate by key, upsert and publish.

A load scans its input once, shuffles it once, and writes valid and quarantined records in the same
pass. It does not read the target table.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from tidewell.functions.columns import alias_columns
from tidewell.operators.frames import join_null_safe
from tidewell.plans.table import TablePlan
from tidewell.replication.shaping import (
    FAULT,
    QUARANTINE,
    REJECTED,
    SKIPPED,
    count_rejected,
    route_documents,
    rules_in,
)
from tidewell.replication.tombstones import apply_tombstones
from tidewell.sources.document_store import require_populated_column
from tidewell.storage.files import Location
from tidewell.storage.store import ROWS, Dataset, Store

log = logging.getLogger(__name__)

# Audit column holding the run number of the load that wrote the row.
RUN = "written_in_run"

# Negated run number, so a reprocessed invalid document keeps its earliest quarantine record.
_PRECEDENCE = "_seniority"

_REPORT_SCHEMA = (
    "table STRING, run_no INT, docs_read BIGINT, rows_written BIGINT, docs_skipped BIGINT, "
    "docs_rejected BIGINT, keys_updated BIGINT"
)


class ConstraintViolationError(ValueError):
    """Raised when documents violate table constraints in a strict load. Nothing is published."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. `keys_updated` is opt-in because it scans the table's keys."""

    table: str
    run_no: int
    docs_read: int
    rows_written: int
    docs_skipped: int = 0
    docs_rejected: int = 0
    keys_updated: int | None = None


@dataclass(frozen=True)
class StagedLoad:
    """A load whose files are written but not yet published.

    Attributes:
        report: The load's metrics.
        before: Snapshot of the table's rows before the load.
        rows: The rows written by the load.
        violations: The constraints violated by rejected documents, as `column:rule`.
    """

    report: LoadReport
    before: Dataset
    rows: Dataset
    violations: Sequence[str]


def replicate(
    plan: TablePlan,
    documents: DataFrame,
    path: str,
    *,
    strict: bool = False,
    lookback: timedelta | None = None,
    count_updates: bool = False,
) -> LoadReport:
    """Upsert the documents above the high-water mark of the table at `path`.

    The table is created if it does not exist. The rows, quarantine, new high-water mark and report
    are published atomically.

    Args:
        plan: Defines how documents are validated and transformed into rows.
        documents: The full collection; the high-water mark filter is pushed down to the source.
        path: The table directory.
        strict: Whether a rejected document fails the load instead of being quarantined.
        lookback: Window before the high-water mark to reprocess. Late-arriving documents with a
            change timestamp older than this window are missed.
        count_updates: Whether to report how many written keys already existed in the table.

    Raises:
        ConstraintViolationError: The load is strict and a document was rejected.
    """
    table = Store(documents.sparkSession, path)
    # Retries of a failed load fail fast on a scan, without shuffling or writing the backlog.
    failure_marker = Location(
        table.spark, f"{table.path}/failed/after-commit-{table.commit_no}"
    )
    if strict and failure_marker.exists():
        backlog = documents.filter(
            _incremental_filter(plan, documents, table, lookback)
        )
        _raise_if_rejected(
            plan, *count_rejected(plan, apply_tombstones(backlog, table))
        )
    staged = stage_changes(plan, documents, table, lookback)
    report = staged.report
    if report.docs_skipped:
        log.warning("%s: skipped %d documents", plan.name, report.docs_skipped)
    if strict and report.docs_rejected:
        table.abandon()
        failure_marker.touch()
        _raise_if_rejected(plan, report.docs_rejected, staged.violations)
    if count_updates:
        report = replace(report, keys_updated=_count_existing_keys(plan, staged))
        table.state["report"] = asdict(report)
    table.publish()
    log.info("%s", report)
    return report


def stage_changes(
    plan: TablePlan,
    documents: DataFrame,
    table: Store,
    lookback: timedelta | None = None,
) -> StagedLoad:
    """Stage the documents above the high-water mark or within the `lookback` window."""
    change_filter = _incremental_filter(plan, documents, table, lookback)
    if not lookback or high_water_mark(table) is None:
        return stage(plan, documents.filter(change_filter), table)

    # Any stored row that supersedes a recent document is also recent, so older files are skipped.
    recent_rows = table[ROWS].read_unmerged().filter(change_filter)
    return stage(plan, documents.filter(change_filter), table, newer_than=recent_rows)


def stage(
    plan: TablePlan,
    documents: DataFrame,
    table: Store,
    *,
    in_order: bool = True,
    newer_than: DataFrame | None = None,
) -> StagedLoad:
    """Write valid `documents` as rows and quarantine the invalid ones, without publishing.

    With `in_order`, loads arrive in change timestamp order and later loads replace earlier rows.
    Otherwise the highest version of each key wins regardless of load order. The first load fixes
    this mode for the table. A row is dropped if `newer_than` contains its key at the same or a
    higher version.
    """
    records = apply_tombstones(route_documents(plan, documents), table)
    _declare_datasets(plan, records.schema, table, in_order)
    before = table[ROWS]
    if not in_order and not before.version:
        raise ValueError(
            f"{table.path} takes loads in order only; old versions would win in it"
        )
    if newer_than is None:
        records = records.withColumn("_is_new", lit(True))
    else:
        records = _flag_new_versions(newer_than, plan, records)

    # Observe metrics in the write stage, where Spark counts a retried task only once.
    observation = Observation()
    routed = (
        records.observe(observation, *_load_metric_columns(), _new_mark(plan, table))
        .filter("_is_new")
        .drop("_documents", "_is_new")
        .withColumns(run_columns(last_run_no(table) + 1))
    )
    written = table.append_routed(routed, [ROWS, QUARANTINE])
    metrics = dict(observation.get)
    violations = rules_in(metrics.pop("reasons"))
    return StagedLoad(
        _record_load(plan, table, **metrics), before, written[ROWS], violations
    )


def stage_rows(plan: TablePlan, rows: DataFrame, table: Store) -> DataFrame:
    """Stage already transformed rows (one per key) as a separate load and return them as stored."""
    rows_with_run = rows.withColumn(RUN, lit(last_run_no(table) + 1))
    table.declare(ROWS, rows_with_run.schema, plan.keys)
    observation = Observation()
    metrics = [F.count("*").alias("docs_read"), F.count("*").alias("rows_written")]
    stored = table.append(
        ROWS, rows_with_run.observe(observation, *metrics, _new_mark(plan, table))
    )
    _record_load(plan, table, **observation.get)
    return stored


def create_table(plan: TablePlan, documents: DataFrame, path: str) -> None:
    """Publish an empty table with a schema derived from `documents`, if it does not exist."""
    table = Store(documents.sparkSession, path)
    if ROWS not in table:
        _declare_datasets(
            plan, route_documents(plan, documents).schema, table, in_order=True
        )
        table.publish()


def declare_quarantine(schema: StructType, table: Store) -> None:
    """Declare the table's quarantine dataset for records of `schema`, deduplicated by document."""
    run_fields = [StructField(name, IntegerType()) for name in (RUN, _PRECEDENCE)]
    table.declare(
        QUARANTINE, StructType([schema[FAULT], *run_fields]), [FAULT], [_PRECEDENCE]
    )


def run_columns(run_no: int) -> dict[str, Column]:
    """Return the audit columns added to every record that a run writes."""
    return {RUN: lit(run_no), _PRECEDENCE: lit(-run_no)}


def high_water_mark(table: Store) -> str | None:
    """Return the maximum value of the mark column, kept in the table state to avoid a scan."""
    return table.state.get("high_water_mark")


def last_run_no(table: Store) -> int:
    """Return the table's latest run number, or 0 if it has never been loaded."""
    return table.state.get("report", {}).get("run_no", 0)


def version_rank(dataset: Dataset) -> Column:
    """Return an ordering for a key's unmerged rows. Readers see the highest-ranked row."""
    return struct(*dataset.version, RUN)


def read_rows(spark: SparkSession, plan: TablePlan, path: str) -> DataFrame:
    """Read the published table."""
    return Store(spark, path)[ROWS].read().select(*plan.columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined records: `outcome`, `reason`, the full `document` and the run number."""
    return Store(spark, path)[QUARANTINE].read().select(f"{FAULT}.*", RUN)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the report of every published load of a table."""
    history = Store(spark, path).state_history(f"report STRUCT<{_REPORT_SCHEMA}>")
    # Deduplicate, because non-load commits such as compactions repeat the previous load's report.
    return history.filter(isnotnull("report")).select("report.*").distinct()


def _incremental_filter(
    plan: TablePlan, documents: DataFrame, table: Store, lookback: timedelta | None
) -> Column:
    require_populated_column(documents, plan.mark_column)
    if high_water_mark(table) is None:
        return isnotnull(plan.mark_column)
    mark = _typed_mark(plan, table)
    return col(plan.mark_column) > (mark - lookback if lookback else mark)


def _raise_if_rejected(
    plan: TablePlan, rejected_count: int, violations: Sequence[str]
) -> None:
    if rejected_count:
        rule_names = ", ".join(violations)
        raise ConstraintViolationError(
            f"{plan.name}: {rejected_count} documents break {rule_names}"
        )


def _declare_datasets(
    plan: TablePlan, schema: StructType, table: Store, in_order: bool
) -> None:
    run = StructField(RUN, IntegerType())
    fields = [schema[name] for name in plan.stored_columns]
    last_write_wins = in_order and not plan.arrival
    table.declare(
        ROWS,
        StructType([*fields, run]),
        plan.keys,
        () if last_write_wins else plan.version,
    )
    declare_quarantine(schema, table)


def _flag_new_versions(
    existing: DataFrame, plan: TablePlan, records: DataFrame
) -> DataFrame:
    """Add `_is_new`, which is false if `existing` has the key at the same or a higher version."""
    version = struct(*plan.version)
    latest = existing.groupBy(_match_key(plan, lit(None))).agg(
        F.max(version).alias("_stored")
    )
    is_new = isnull("_stored") | (version > col("_stored"))
    return (
        records.select("*", _match_key(plan, col(FAULT)))
        .join(latest, "_match_key", "left")
        .select(*records.columns, is_new.alias("_is_new"))
    )


def _match_key(plan: TablePlan, fault: Column) -> Column:
    """Build the join key, salting the null keys of invalid documents with a hash to avoid skew."""
    salt = when(fault.isNotNull(), xxhash64(fault))
    return struct(*plan.keys, salt.alias("_spread")).alias("_match_key")


@lru_cache
def _load_metric_columns() -> list[Column]:
    outcome = col(f"{FAULT}.outcome")
    doc_count = col("_documents")
    return alias_columns(
        {
            "docs_read": F.sum(doc_count),
            "docs_skipped": F.sum(when(outcome == SKIPPED, doc_count)),
            "docs_rejected": F.sum(when(outcome == REJECTED, doc_count)),
            "rows_written": count_if(outcome.isNull() & col("_is_new")),
            # The set size is bounded by the number of combinations of the plan's constraints.
            "reasons": collect_set(when(outcome == REJECTED, col(f"{FAULT}.reason"))),
        }
    )


def _typed_mark(plan: TablePlan, table: Store) -> Column:
    return lit(high_water_mark(table)).cast(
        table[ROWS].schema[plan.mark_column].dataType
    )


def _new_mark(plan: TablePlan, table: Store) -> Column:
    """Build the aggregate that computes the post-load high-water mark as a string."""
    mark = greatest(F.max(plan.mark_column), _typed_mark(plan, table))
    return mark.cast("string").alias("mark")


def _record_load(
    plan: TablePlan, table: Store, mark: str | None, **counts: int | None
) -> LoadReport:
    counts = {name: count or 0 for name, count in counts.items()}
    report = LoadReport(plan.name, last_run_no(table) + 1, **counts)
    table.state.update(high_water_mark=mark, report=asdict(report))
    return report


def _count_existing_keys(plan: TablePlan, staged: StagedLoad) -> int:
    if not staged.before.folders:
        return 0
    existing_keys = staged.before.read_unmerged().select(*plan.keys)
    return join_null_safe(
        staged.rows.read(), existing_keys, plan.keys, "left_semi"
    ).count()
