"""Idempotency tests: rerunning a job on the same output changes no stored data except run logs."""

import inspect
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tidewell.registry import all_jobs
from tidewell.replication.load import run_columns
from tidewell.replication.shaping import QUARANTINE
from tidewell.storage.store import ROWS, Store

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "output" in inspect.signature(job).parameters
}

# These jobs return per-run changes or a cumulative run log, so their results can differ on a rerun.
JOBS_WITH_RUN_REPORTS = {
    "character_delivery_merge",
    "load_metrics",
    "quarantine_reload",
    "replica_reconciliation",
    "replication_cycle",
    "user_activity_incremental",
}


def multiset(df: DataFrame) -> Counter:
    """Return the rows as a multiset, excluding fitted values that vary with summation order."""
    deterministic_df = df.drop("mix", "topic_share", "forecast", "distance")
    return Counter(map(repr, deterministic_df.toArrow().to_pylist()))


def stored(spark: SparkSession, job: str, folder: Path) -> dict[tuple, Counter]:
    """Return each dataset under `folder` as a multiset, keyed by store path and dataset name.

    Run columns are dropped where a rerun rewrites rows by design: upserts and quarantine reloads.
    """
    rewritten_datasets = {ROWS, QUARANTINE} if job == "quarantine_reload" else {ROWS}
    ignored_columns = dict.fromkeys(rewritten_datasets, list(run_columns(0)))
    paths = {commit.parents[1] for commit in folder.rglob("commits/*.json")}
    stores = [Store(spark, str(path)) for path in paths]
    return {
        (store.path, name): multiset(
            store[name].read().drop(*ignored_columns.get(name, []))
        )
        for store in stores
        for name in store
    }


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run each selected job twice, capturing its result and stored datasets after each run."""

    def run_twice(name: str, folder: Path) -> list[tuple]:
        results = (
            multiset(JOBS[name](spark, odd_dir, output=str(folder))) for _ in range(2)
        )
        return [(result, stored(spark, name, folder)) for result in results]

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = [test.callspec.params["job"] for test in module_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    root = tmp_path_factory.mktemp("retries")
    yield {name: pool.submit(run_twice, name, root / name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(runs, job):
    (first_result, first_stored), (second_result, second_stored) = runs[job].result()
    assert first_stored.keys() == second_stored.keys()
    for dataset, rows in first_stored.items():
        assert not (rows - second_stored[dataset]) + (
            second_stored[dataset] - rows
        ), dataset
    if job not in JOBS_WITH_RUN_REPORTS:
        assert not (first_result - second_result) + (second_result - first_result)
