"""Replication jobs that read from a data directory.

Jobs that write data take an `output` directory, which defaults to a new one in the shared scratch
space. Jobs that load incrementally replay history as one load per entry in `RUN_TIMES`; they
leave an up-to-date table unchanged.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, trim

from tidewell.operators.frames import from_rows, union_all, union_labelled
from tidewell.plans.custom import (
    LATEST_VERDICTS,
    TICKETS_BY_ARRIVAL,
    UNCHECKED_EVENTS,
    UNCHECKED_SESSIONS,
    USER_DATA_PLANS,
)
from tidewell.plans.schedule import RUN_TIMES, RunTimes, visible_at
from tidewell.plans.shop import PLANS, PRODUCT_PRICE_HISTORY, USER_SESSIONS
from tidewell.plans.table import TablePlan
from tidewell.plans.views import SUPPORT_EFFICIENCY, USER_ACTIVITY, ViewPlan
from tidewell.replication import (
    audits,
    changes,
    erasure,
    lateness,
    reconcile,
    relational,
    targets,
    views,
)
from tidewell.replication.cycle import VIEWS_STEP, Database, run_cycle
from tidewell.replication.load import (
    RUN,
    read_rows,
    read_run_log,
    replicate,
    stage,
    stage_changes,
)
from tidewell.session import run_in_parallel
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.tables import read_collections, read_table
from tidewell.storage.scratch import new_scratch_path
from tidewell.storage.store import ROWS, Dataset, Store, save


def replicate_user_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally replicate sessions into `user_sessions` and return the table."""
    return _replicate_and_read(spark, data_dir, "session_docs", output)


def replicate_product_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate price histories into `product_price_history`, rounding current prices to cents."""
    return _replicate_and_read(spark, data_dir, "price_docs", output)


def replicate_event_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate log events into `event_logs`, preserving their free-form JSON details."""
    return _replicate_and_read(spark, data_dir, "event_docs", output)


def replicate_support_tickets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate tickets into `support_tickets`, keeping the latest state of each ticket."""
    return _replicate_and_read(spark, data_dir, "ticket_docs", output)


def replicate_user_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate recommendation lists into `user_recommendations`; a new list replaces the old."""
    return _replicate_and_read(spark, data_dir, "recommendation_docs", output)


def replicate_moderation_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate reviews into `moderation_queue`, which allows ratings from 1 to 5 only."""
    return _replicate_and_read(spark, data_dir, "review_docs", output)


def replicate_search_queries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate searches into `search_queries`, preserving their free-form JSON filters."""
    return _replicate_and_read(spark, data_dir, "search_docs", output)


def replicate_custom_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    collection: str = "review_docs",
    plan: TablePlan = LATEST_VERDICTS,
) -> DataFrame:
    """Replicate with a custom transform and keys (default: latest verdict per user and product)."""
    return _replicate_and_read(spark, data_dir, collection, output, plan)


def replicate_with_lookback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overlap: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Replicate events, looking back `overlap` from the high-water mark to catch late arrivals.

    Versions that are already loaded or older than the stored one are ignored.
    `written_in_run` identifies the run that last changed each row.
    """
    path = output or new_scratch_path(spark, UNCHECKED_EVENTS.name)
    _replay_loads(
        UNCHECKED_EVENTS,
        read_table(spark, data_dir, "event_docs"),
        path,
        lookback=overlap,
    )
    return Store(spark, path)[ROWS].read().select(*UNCHECKED_EVENTS.columns, RUN)


def replicate_by_arrival(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate tickets by arrival time so that late-arriving versions are never missed."""
    return _replicate_and_read(
        spark, data_dir, "ticket_docs", output, TICKETS_BY_ARRIVAL
    )


def replication_cycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: RunTimes = RUN_TIMES,
) -> DataFrame:
    """Run the cycle in strict mode and report each step's outcome and resulting row count.

    A step is done, failed, or blocked by an upstream failure. The view refresh step reports the
    row count of `user_activity`.
    """
    database = Database(spark, output or new_scratch_path(spark, "database"))
    collections = read_collections(spark, data_dir)
    outcomes, targets = [], []
    for run_no, run_time in enumerate(run_times, start=1):
        visible = {
            name: visible_at(documents, run_time)
            for name, documents in collections.items()
        }
        for step in run_cycle(visible, database):
            outcomes.append((run_no, step.name, step.outcome))
            targets.append(_get_target_dataset(step.name, database))
    rows = [
        (*row, count)
        for row, count in zip(outcomes, _count_rows(spark, targets), strict=True)
    ]
    return from_rows(
        spark, rows, "run_no INT, step STRING, outcome STRING, target_rows BIGINT"
    )


def replicated_table_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one cycle that quarantines violations, then count the rows of every table and view."""
    database = Database(spark, output or new_scratch_path(spark, "database"))
    run_cycle(read_collections(spark, data_dir), database, strict=False)
    return database.row_counts()


def load_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load all seven tables in parallel and return their stored run logs."""
    database = Database(spark, output or new_scratch_path(spark, "database"))

    def load_table(name: str) -> DataFrame:
        path = database.table_path(PLANS[name])
        _replay_loads(
            PLANS[name], read_table(spark, data_dir, name), path, count_updates=True
        )
        return read_run_log(spark, path).select(
            "run_no",
            lit(name).alias("source_table"),
            "docs_read",
            "docs_skipped",
            "docs_rejected",
            (col("rows_written") - col("keys_updated")).alias("keys_inserted"),
            "keys_updated",
        )

    return union_all(run_in_parallel(spark, load_table, PLANS))


def replica_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load sessions, then report and repair missing or stale rows."""
    documents = read_table(spark, data_dir, "session_docs")
    path = output or new_scratch_path(spark, UNCHECKED_SESSIONS.name)
    _replay_loads(UNCHECKED_SESSIONS, documents, path)
    return reconcile.repair(UNCHECKED_SESSIONS, documents, path).select(
        "session_id",
        "problem",
        col("last_modified").alias("source_modified"),
        "table_modified",
        "changed_columns",
    )


def quarantine_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sessions, fix padded IDs and null arrays in quarantine, and return recovered rows."""
    path = output or new_scratch_path(spark, USER_SESSIONS.name)
    replicate(USER_SESSIONS, read_table(spark, data_dir, "session_docs"), path)
    reloaded = reconcile.reload_quarantine(spark, USER_SESSIONS, path, _repair_sessions)
    return reloaded.rows.read().select(*USER_SESSIONS.columns)


def relational_price_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load price histories and return them with arrays encoded as JSON for a relational target."""
    path = output or new_scratch_path(spark, PRODUCT_PRICE_HISTORY.name)
    replicate(PRODUCT_PRICE_HISTORY, read_table(spark, data_dir, "price_docs"), path)
    return relational.encode(read_rows(spark, PRODUCT_PRICE_HISTORY, path))


def relational_mirror(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: Endpoint | None = None,
) -> DataFrame:
    """Incrementally replicate all seven collections to a relational target and return its rows.

    Unless `target` specifies a database, a directory under `output` is used instead.
    """
    root = output or new_scratch_path(spark, "mirror")
    destination = targets.open_target(spark, target or Endpoint(f"{root}/target"))
    collections = read_collections(spark, data_dir)
    for run_time in RUN_TIMES:
        visible = {
            name: visible_at(documents, run_time)
            for name, documents in collections.items()
        }
        targets.mirror_collections(visible, destination, f"{root}/work")
    return targets.read_mirrored(destination, f"{root}/work")


def dormant_user_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Load the five user data tables, erase dormant users, and return the remaining rows."""
    database = Database(spark, output or new_scratch_path(spark, "database"))
    tables = {
        plan.name: Store(spark, database.table_path(plan))
        for plan in USER_DATA_PLANS.values()
    }

    def load_table(name: str) -> None:
        table = tables[USER_DATA_PLANS[name].name]
        stage(
            USER_DATA_PLANS[name],
            read_table(spark, data_dir, name),
            table,
            in_order=False,
        )
        table.publish()

    def read_remaining_rows(plan: TablePlan) -> DataFrame:
        key = col(plan.keys[0]).alias("row_key")
        return database.table(plan).select(key, "user_id", "last_modified")

    run_in_parallel(spark, load_table, USER_DATA_PLANS)
    erasure.erase_dormant_users(tables, database.views(), cutoff)
    remaining = {
        name: read_remaining_rows(plan) for name, plan in USER_DATA_PLANS.items()
    }
    return union_labelled(remaining, "source_table")


def user_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the session count, mean duration in seconds and page views per user."""
    return _materialize_view(
        USER_ACTIVITY, read_table(spark, data_dir, "session_docs"), output
    )


def support_efficiency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the ticket count and mean resolution seconds per status and issue type."""
    return _materialize_view(
        SUPPORT_EFFICIENCY, read_table(spark, data_dir, "ticket_docs"), output
    )


def user_activity_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: RunTimes = RUN_TIMES,
) -> DataFrame:
    """Incrementally refresh the user activity view and return the rows changed in each run."""
    documents = read_table(spark, data_dir, "session_docs")
    path = output or new_scratch_path(spark, USER_SESSIONS.name)
    changes_per_run = []
    for run_time in run_times:
        table = Store(spark, path)
        staged = stage_changes(USER_SESSIONS, visible_at(documents, run_time), table)
        changed_rows = views.refresh_incrementally(USER_ACTIVITY, table, staged)
        table.publish()
        changes_per_run.append(
            changed_rows.select(lit(staged.report.run_no).alias("run_no"), "*")
        )
    return union_all(changes_per_run)


def changes_in_apply_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mark: datetime = datetime(2025, 2, 28, 23, 59, 59, 999_000),
    batch_size: int = 2000,
) -> DataFrame:
    """Export session changes after a high-water mark, numbered and grouped into commit batches."""
    documents = read_table(spark, data_dir, "session_docs")
    path = output or new_scratch_path(spark, "session_changes")
    numbered = changes.export_changes(documents, mark, path, batch_size)
    return numbered.select(
        "apply_no", "batch_no", "doc_id", "session_id", "last_modified"
    )


def ticket_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the SCD Type 2 history of each ticket's status and issue type."""
    documents = read_table(spark, data_dir, "ticket_docs")
    periods = changes.build_state_history(
        documents, "ticket_id", ["status", "issue_type"]
    )
    return save(
        periods,
        output or new_scratch_path(spark, "ticket_history"),
        "ticket_status_history",
    )


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and keys of every collection as a pre- or post-load check."""
    return audits.count_documents(read_collections(spark, data_dir))


def skipped_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed documents and report the invalid columns of each."""
    quarantine = Store(spark, output or new_scratch_path(spark, "quarantine"))
    return audits.quarantine_malformed(read_collections(spark, data_dir), quarantine)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that violate each constraint, as a check before a strict load."""
    return audits.count_violations(read_collections(spark, data_dir))


def high_water_marks(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 1, 1), *RUN_TIMES[:-1]),
) -> DataFrame:
    """Report each table's high-water mark and pending and missed document counts per cutoff."""
    return lateness.audit_high_water_marks(read_collections(spark, data_dir), cutoffs)


def late_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late-arriving documents that hourly loads silently miss."""
    return lateness.find_late_documents(read_collections(spark, data_dir))


def lookback_tradeoff(
    spark: SparkSession, data_dir: str, hours: Sequence[int] = (0, 1, 24, 72, 168, 720)
) -> DataFrame:
    """Count the documents that hourly loads would still miss for each lookback window."""
    return lateness.count_missed(read_collections(spark, data_dir), hours)


def runaway_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that hourly loads miss only because clock skew raised the high-water mark."""
    return lateness.find_clock_skew_misses(read_collections(spark, data_dir))


def approx_storage_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles to help size the lookback window."""
    return lateness.estimate_storage_lag(read_collections(spark, data_dir))


def _replay_loads(plan: TablePlan, documents: DataFrame, path: str, **options) -> None:
    """Load a table once per run time, forwarding `options` to `replicate`."""
    for run_time in RUN_TIMES:
        replicate(plan, visible_at(documents, run_time), path, **options)


def _replicate_and_read(
    spark: SparkSession,
    data_dir: str,
    collection: str,
    output: str | None,
    plan: TablePlan | None = None,
) -> DataFrame:
    plan = plan or PLANS[collection]
    path = output or new_scratch_path(spark, plan.name)
    _replay_loads(plan, read_table(spark, data_dir, collection), path)
    return read_rows(spark, plan, path)


def _get_target_dataset(step: str, database: Database) -> Dataset:
    if step == VIEWS_STEP:
        return database.views()[USER_ACTIVITY.name]
    return Store(database.spark, database.table_path(PLANS[step]))[ROWS]


def _count_rows(spark: SparkSession, datasets: Sequence[Dataset]) -> list[int]:
    """Return each dataset's row count, counting datasets with the same directories only once."""
    distinct = {tuple(dataset.folders): dataset for dataset in datasets}
    counts = dict(
        zip(
            distinct,
            run_in_parallel(spark, Dataset.count, distinct.values()),
            strict=True,
        )
    )
    return [counts[tuple(dataset.folders)] for dataset in datasets]


def _materialize_view(
    view: ViewPlan, documents: DataFrame, output: str | None
) -> DataFrame:
    path = output or new_scratch_path(documents.sparkSession, view.name)
    return save(views.from_documents(view, documents), path, view.name)


def _repair_sessions(documents: DataFrame) -> DataFrame:
    trimmed_ids = {name: trim(name) for name in ("session_id", "user_id")}
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("pages_visited", "actions")
    }
    return documents.withColumns(trimmed_ids | non_null_arrays)
