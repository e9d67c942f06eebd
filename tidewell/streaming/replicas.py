"""Continuous replication without a high-water mark, so late-arriving documents are also loaded."""

from pyspark.sql import DataFrame

from tidewell.operators.frames import empty
from tidewell.plans.table import TablePlan
from tidewell.plans.views import ViewPlan
from tidewell.replication import views
from tidewell.replication.load import stage
from tidewell.storage.store import ROWS, Store
from tidewell.streaming.sinks import run_available_now, build_store_sink


def replicate_stream(
    plan: TablePlan, documents: DataFrame, path: str, view: ViewPlan | None = None
) -> None:
    """Upsert a stream of documents into the table at `path` and incrementally refresh `view`.

    The highest version of each key is kept, regardless of arrival order or batch boundaries. Each
    batch's rows, quarantined records and view changes are published atomically.
    """

    def upsert_batch(batch_df: DataFrame, store: Store) -> None:
        staged = stage(plan, batch_df, store, in_order=False)
        if view:
            views.refresh_incrementally(view, store, staged)

    spark = documents.sparkSession
    run_available_now(spark, build_store_sink(documents, path, upsert_batch))
    store = Store(spark, path)
    if ROWS not in store:
        # No data has arrived yet. Create an empty table so readers can still query it.
        upsert_batch(empty(spark, documents.schema), store)
        store.publish()
