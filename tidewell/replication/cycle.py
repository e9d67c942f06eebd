"""The scheduled replication cycle: load the seven tables, then refresh the views."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.frames import empty, union_labelled
from tidewell.plans.shop import PLANS
from tidewell.plans.table import TablePlan
from tidewell.plans.views import VIEWS, ViewPlan
from tidewell.replication import views
from tidewell.replication.load import (
    ConstraintViolationError,
    create_table,
    read_rows,
    replicate,
)
from tidewell.session import run_in_parallel
from tidewell.sources.document_store import Collections
from tidewell.sources.schemas import TABLES, to_ddl
from tidewell.storage.store import Store

log = logging.getLogger(__name__)

VIEWS_STEP = "views"
STEPS = (*PLANS, VIEWS_STEP)


@dataclass(frozen=True)
class StepResult:
    """The outcome of a cycle step: done, failed, or blocked by an upstream failure."""

    name: str
    outcome: str
    error: str | None = None


@dataclass(frozen=True)
class Database:
    """A directory containing the seven replicated tables and the two views."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        """Create any missing tables and views with no rows, leaving existing ones unchanged."""
        run_in_parallel(self.spark, self._create_table, PLANS)
        store = self.views()
        if not all(view.name in store for view in VIEWS):
            for view in VIEWS:
                store.declare(view.name, self._build(view).schema)
            store.publish()

    def table_path(self, plan: TablePlan) -> str:
        """Return a table's storage path."""
        return f"{self.path}/{plan.name}"

    def table(self, plan: TablePlan) -> DataFrame:
        """Read the latest published snapshot of a table."""
        return read_rows(self.spark, plan, self.table_path(plan))

    def views(self) -> Store:
        """Return a store with a consistent snapshot of both views."""
        return Store(self.spark, f"{self.path}/views")

    def relations(self) -> dict[str, DataFrame]:
        """Return all published tables and views, keyed by name."""
        store = self.views()
        tables = {plan.name: self.table(plan) for plan in PLANS.values()}
        return tables | {view.name: store[view.name].read() for view in VIEWS}

    def row_counts(self) -> DataFrame:
        """Return the row count of every table and view."""
        count = F.count("*").alias("table_rows")
        counts = {name: df.agg(count) for name, df in self.relations().items()}
        return union_labelled(counts, "table_name")

    def register(self) -> None:
        """Register the published tables and views as temporary views for `spark.sql`."""
        for name, df in self.relations().items():
            df.createOrReplaceTempView(name)

    def refresh_views(self) -> None:
        """Rebuild both views from the tables."""
        views.refresh(self.spark, f"{self.path}/views", self._build)

    def _create_table(self, collection: str) -> None:
        plan = PLANS[collection]
        create_table(
            plan, empty(self.spark, to_ddl(TABLES[collection])), self.table_path(plan)
        )

    def _build(self, view: ViewPlan) -> DataFrame:
        return views.from_table(view, Store(self.spark, self.table_path(view.table)))


def run_cycle(
    collections: Collections,
    database: Database,
    *,
    strict: bool = True,
    lookback: timedelta | None = None,
) -> list[StepResult]:
    """Load each collection from its table's high-water mark, then refresh the views.

    In strict mode, tables load in a fixed order and the cycle stops at the first constraint
    violation: that table is unchanged and the remaining steps are blocked. Otherwise violations
    are quarantined and tables load in parallel. `lookback` is passed to each load.
    """

    def load_table(name: str) -> StepResult:
        path = database.table_path(PLANS[name])
        try:
            replicate(
                PLANS[name], collections[name], path, strict=strict, lookback=lookback
            )
        except ConstraintViolationError as violation:
            log.error("cycle stopped: %s", violation)
            return StepResult(name, "failed", str(violation))
        return StepResult(name, "done")

    database.create()
    steps = []
    for step in (
        map(load_table, PLANS)
        if strict
        else run_in_parallel(database.spark, load_table, PLANS)
    ):
        steps.append(step)
        if step.error:
            return steps + [StepResult(name, "blocked") for name in STEPS[len(steps) :]]
    database.refresh_views()
    return [*steps, StepResult(VIEWS_STEP, "done")]
