"""Job discovery and lookup of the reference SQL that jobs are tested against."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tidewell.analytics import jobs as analytics
from tidewell.characters import jobs as characters
from tidewell.dumps import jobs as dumps
from tidewell.learning import jobs as learning
from tidewell.replication import drills
from tidewell.replication import jobs as replication
from tidewell.streaming import jobs as streaming

# A job takes a SparkSession and a data directory; any other parameters have defaults.
Job = Callable[..., DataFrame]

_JOB_MODULES = (replication, drills, dumps, characters, streaming, analytics, learning)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definition(job: Job) -> str | None:
    """Return a job's reference DuckDB query over the raw tables, or None if it has none.

    Queries live in the `sql` directory of the job's package and favour clarity over scalability.
    """
    module = inspect.getmodule(job)
    if not module.__package__:
        return None
    path = files(module.__package__) / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
