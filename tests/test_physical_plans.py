"""Physical plan tests for the main jobs: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from tests.builders import session
from tests.support import at, raw_table, collect_sorted_rows, uuid
from tidewell.analytics import co_views
from tidewell.analytics import jobs as analytics
from tidewell.functions.times import timestamp
from tidewell.operators.ordered import sum_before, with_running
from tidewell.operators.parsing import with_json_fields
from tidewell.plans.shop import PLANS
from tidewell.plans.views import USER_ACTIVITY
from tidewell.replication import targets, views
from tidewell.replication.load import read_quarantine
from tidewell.replication.shaping import route_documents
from tidewell.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's formatted physical plan."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def evaluated(spark, monkeypatch) -> list[DataFrame]:
    """Record the DataFrames that are written, collected or counted during a test."""
    dfs, df_class = [], type(spark.range(0))

    def spy_on(cls: type, action: str) -> None:
        def wrapper(self, *args, original=getattr(cls, action), **kwargs):
            dfs.append(self._df if cls is DataFrameWriter else self)
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    spy_on(DataFrameWriter, "parquet")
    spy_on(df_class, "collect")
    spy_on(df_class, "count")
    return dfs


def shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle, in bottom-up plan order."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("collection", PLANS)
def test_incremental_load_pushes_down_filter_with_one_scan_and_shuffle(
    spark, sample_dir, plan_of, collection
):
    documents = read_table(spark, sample_dir, collection)
    changes = documents.filter(col("last_modified") > timestamp(at("03-01")))
    plan = plan_of(route_documents(PLANS[collection], changes))

    assert re.search(r"PushedFilters: .*GreaterThan\(last_modified", plan)
    assert plan.count("ReadSchema") == 1
    assert len(shuffled_columns(plan)) == 1
    assert "Python" not in plan


def test_activity_view_prunes_arrays_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    documents = read_table(spark, sample_dir, "session_docs")
    plan = plan_of(views.from_documents(USER_ACTIVITY, documents))

    session_shuffle, _ = shuffled_columns(plan)
    assert not re.search("pages_visited|actions|device", session_shuffle)
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_cohort_retention_prunes_unused_columns(spark, sample_dir, plan_of):
    (schema,) = re.findall(
        "ReadSchema: .*", plan_of(analytics.cohort_retention(spark, sample_dir))
    )
    assert not re.search("pages_visited|actions|device|end_time|stored_at", schema)


def test_price_intervals_reuse_one_partitioning(spark, sample_dir, plan_of):
    assert (
        len(shuffled_columns(plan_of(analytics.price_intervals(spark, sample_dir))))
        == 1
    )


def test_json_is_parsed_once_for_fields_and_filters(spark, sample_dir, plan_of):
    documents = read_table(spark, sample_dir, "event_docs")
    events = with_json_fields(documents, "details", ["ip", "location"])
    assert plan_of(events.filter(col("ip") != col("location"))).count("parseJson") == 1


def test_running_aggregates_avoid_single_partition(wide_spark, plan_of):
    totals = with_running(wide_spark.range(1000), [], ["id"], total=sum_before("id"))
    assert "SinglePartition" not in plan_of(totals)


@pytest.mark.parametrize(("short_session", "tasks"), [(4, 2), (5, 4)])
def test_co_views_shuffle_numeric_ids_and_scale_partitions_with_pair_count(
    wide_spark, plan_of, monkeypatch, short_session, tasks
):
    monkeypatch.setattr(co_views, "PAIRS_PER_TASK", 5)
    pages = [f"/product/{i}" for i in range(5)]
    documents = [session(1, pages_visited=pages[:4]), session(2, pages_visited=pages)]
    sessions = raw_table(wide_spark, "session_docs", *documents)
    plan = plan_of(
        co_views.find_co_viewed_products(sessions, short_session=short_session)
    )

    pair_shuffles = [
        columns
        for columns in shuffled_columns(plan)
        if re.search("sum|max|shared", columns)
    ]
    assert [
        "rank_no" in columns for columns in pair_shuffles if "product_id" in columns
    ] == [True]
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(tasks)] * 2


def test_mirror_shuffles_rows_twice_on_write_and_once_on_read(
    wide_spark, path, plan_of, monkeypatch
):
    target = targets.FolderTarget(wide_spark, f"{path}/target")
    work_dir = f"{path}/work"
    written_dfs = []

    def spy_parquet(writer, *args, original=DataFrameWriter.parquet, **kwargs):
        written_dfs.append(writer._df)
        original(writer, *args, **kwargs)

    def mirror(*documents):
        collections = {
            "session_docs": raw_table(wide_spark, "session_docs", *documents)
        }
        targets.mirror_collections(collections, target, work_dir)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(targets, "PLANS", {"session_docs": PLANS["session_docs"]})
    monkeypatch.setattr(targets, "BATCH_SIZES", {"session_docs": 7})
    invalid_docs = [session(i, "01-03", device=None) for i in range(30)]
    mirror(*invalid_docs, *map(session, range(50)))
    assert sum(len(shuffled_columns(plan_of(df))) for df in written_dfs) == 2
    assert sum("device" in df.columns for df in written_dfs) == 3

    mirror(*invalid_docs, session(49, "01-02"))
    mirrored = targets.read_mirrored(target, work_dir)
    shuffles = shuffled_columns(plan_of(mirrored))
    assert sorted("device" in columns for columns in shuffles) == [False, True]
    expected = [*((uuid(i), 1, i // 7 + 1) for i in range(49)), (uuid(49), 2, 1)]
    assert collect_sorted_rows(mirrored, "row_key", "run_no", "batch_no") == expected
    assert collect_sorted_rows(
        read_quarantine(wide_spark, f"{work_dir}/user_sessions"), "reason", targets.RUN
    ) == [("device:not_null", 1)] * len(invalid_docs)


def test_mirror_scans_stored_data_once(spark, path, plan_of, evaluated, monkeypatch):
    target = targets.FolderTarget(spark, f"{path}/target")
    work_dir = f"{path}/work"
    monkeypatch.setattr(targets, "PLANS", {"session_docs": PLANS["session_docs"]})
    for day in ("01-01", "01-02", "01-03"):
        evaluated.clear()
        documents = raw_table(
            spark, "session_docs", session(1, day), session(2, day, device=None)
        )
        targets.mirror_collections({"session_docs": documents}, target, work_dir)
        assert sum(plan_of(df).count("ReadSchema") for df in evaluated) == 2

    plan = plan_of(targets.read_mirrored(target, work_dir))
    assert plan.count("ReadSchema") == 2
    assert "Broadcast" not in plan
