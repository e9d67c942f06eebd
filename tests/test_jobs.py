"""Tests that each job matches its SQL definition on realistic, edge-case and empty tables."""

import inspect
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql
from tidewell.registry import all_jobs, get_sql_definition

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def results(
    request, spark, wide_spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict]:
    """Submit the jobs for the selected tests and yield their futures, keyed by (job, tables).

    A job on small tables leaves most cores idle, so jobs run concurrently. Runs of the same job
    are serialized with a lock because they may share a catalog table.
    """
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (wide_spark, odd_dir),
        "empty": (spark, empty_dir),
    }
    job_locks = defaultdict(Lock)

    def run_job(job: str, tables: str, lock: Lock) -> pa.Table:
        with lock:
            return JOBS[job](*inputs[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    futures: dict[tuple[str, str], Future] = {}
    for test in request.session.items:
        if "results" in test.fixturenames and test.module is request.module:
            job, tables = test.callspec.params["job"], test.callspec.params["tables"]
            futures[job, tables] = pool.submit(run_job, job, tables, job_locks[job])
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(request, results, job, tables):
    expected = run_sql(
        request.getfixturevalue(f"{tables}_dir"), get_sql_definition(JOBS[job])
    )
    assert_same_rows(results[job, tables].result(), expected)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_job_without_sql_handles_edge_case_and_empty_tables(results, job, tables):
    row_count = results[job, tables].result().num_rows
    assert row_count > 0 or tables == "empty"


def test_every_job_has_docstring_and_requires_only_session_and_data_dir():
    for job in JOBS.values():
        assert job.__doc__
        inspect.signature(job).bind("session", "folder")
