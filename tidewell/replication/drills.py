"""Recovery drills: inject job failures in a scratch directory and report what readers see."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, lit, zeroifnull

from tidewell.operators.frames import union_all, union_labelled
from tidewell.plans.schedule import RUN_TIMES, visible_at
from tidewell.plans.shop import USER_SESSIONS
from tidewell.plans.views import SUPPORT_EFFICIENCY, USER_ACTIVITY, ViewPlan
from tidewell.replication import views
from tidewell.replication.load import replicate, stage_changes
from tidewell.sources.tables import read_table
from tidewell.storage.scratch import new_scratch_path
from tidewell.storage.store import ROWS, Store

log = logging.getLogger(__name__)

# The column in each view that holds the source row count.
_ROW_COUNT_COLUMNS = {
    USER_ACTIVITY.name: "total_sessions",
    SUPPORT_EFFICIENCY.name: "ticket_count",
}


class InjectedFailureError(RuntimeError):
    """Raised to simulate a failure during a recovery drill."""


def replication_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate that a session load is atomic and idempotent.

    After an initial load, a second one stages its files without publishing. It is then retried
    and rerun, each time from persisted state alone. Returns one row of published table metrics
    per stage: the interrupted load must change nothing, and the rerun must not add duplicates.
    """
    documents = read_table(spark, data_dir, "session_docs")
    path = new_scratch_path(spark, "restart_drill")

    replicate(USER_SESSIONS, visible_at(documents, RUN_TIMES[0]), path)
    metrics_by_stage = {"first": _table_metrics(Store(spark, path))}

    uncommitted = stage_changes(USER_SESSIONS, documents, Store(spark, path))
    log.warning(
        "stopped a load that had written %d rows", uncommitted.report.rows_written
    )
    metrics_by_stage["stopped"] = _table_metrics(Store(spark, path))

    for stage in ("retried", "repeated"):
        replicate(USER_SESSIONS, documents, path)
        metrics_by_stage[stage] = _table_metrics(Store(spark, path))
    return union_labelled(metrics_by_stage, "stage")


def refresh_views_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate that both views are published in one atomic refresh.

    The first refresh reads the documents visible at the first run. The second reads all of them
    but fails after building the first view. The third succeeds. Returns one row per attempt and
    view, with the published view's row count and the number of source rows it covers.
    """
    documents = {
        USER_ACTIVITY.name: read_table(spark, data_dir, "session_docs"),
        SUPPORT_EFFICIENCY.name: read_table(spark, data_dir, "ticket_docs"),
    }
    path = new_scratch_path(spark, "refresh_drill")

    def try_refresh(
        attempt_no: int, as_of: datetime | None, fail_on: ViewPlan | None = None
    ) -> DataFrame:
        def build_view(view: ViewPlan) -> DataFrame:
            if view is fail_on:
                raise InjectedFailureError(f"interrupted before {view.name}")
            return views.from_documents(view, visible_at(documents[view.name], as_of))

        try:
            views.refresh(spark, path, build_view)
        except InjectedFailureError as error:
            log.error("refresh %d failed: %s", attempt_no, error)
        return _view_metrics(Store(spark, path)).select(
            lit(attempt_no).alias("attempt_no"), "*"
        )

    attempts = [
        try_refresh(1, RUN_TIMES[0]),
        try_refresh(2, None, SUPPORT_EFFICIENCY),
        try_refresh(3, None),
    ]
    return union_all(attempts)


def _table_metrics(sessions: Store) -> DataFrame:
    df = sessions[ROWS].read(pages=array_size("pages_visited"))
    return df.agg(
        count("*").alias("table_rows"),
        zeroifnull(F.sum("pages")).alias("total_pages"),
        F.max("last_modified").alias("high_water_mark"),
    )


def _view_metrics(view_store: Store) -> DataFrame:
    metrics = {}
    for name, count_column in _ROW_COUNT_COLUMNS.items():
        rows_covered = zeroifnull(F.sum(count_column)).alias("rows_covered")
        metrics[name] = (
            view_store[name].read().agg(count("*").alias("view_rows"), rows_covered)
        )
    return union_labelled(metrics, "view_name")
