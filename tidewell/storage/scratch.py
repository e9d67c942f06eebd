"""Working space in the shared folder named by `spark.checkpoint.dir`.

Everything written here outlives the executors that wrote it. Each application has a subfolder of
its own, which can be expired once the application has ended. Steps can be given back earlier.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from tidewell.functions.columns import alias_columns
from tidewell.storage.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Codec for full table copies. Spark's default barely compresses strings such as UUIDs.
HIGH_COMPRESSION_CODEC = "zstd"

# Checkpoints this process has written and not yet deleted, and the DataFrames that read them.
_checkpoint_sessions: dict[str, SparkSession] = {}
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Checkpoints written by the job running in this thread's innermost `materialize_result` call.
_intermediate_paths: ContextVar[list[str]] = ContextVar("interim")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/tidewell/{app_id}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write rows to Parquet and read them back, to truncate lineage and get size statistics.

    This also makes a per-key aggregate safe to join back onto skewed data. Spark broadcasts the
    materialized side only if it is small, and otherwise can split a hot key's partition, which it
    cannot do while the aggregation is in the same stage as the join.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    _checkpoint_sessions[path] = rows.sparkSession
    _intermediate_paths.get([]).append(path)
    rows.write.parquet(path, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize rows and compute aggregate metrics during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *alias_columns(metrics)))
    return materialized_df, Row(**observation.get)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, size=count("*"))
    return materialized_df, metrics.size


def materialize_result(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `job(*args)` and delete its intermediate checkpoints.

    Cleanup runs even if the job fails. Checkpoints from other threads are unaffected, so jobs can
    run concurrently.
    """
    intermediate_paths, context = [], copy_context()
    context.run(_intermediate_paths.set, intermediate_paths)
    try:
        return materialize(context.run(job, *args))
    finally:
        for path in intermediate_paths:
            _delete(path)


def release(*dfs: DataFrame) -> None:
    """Delete checkpoints that are no longer needed. Ignores DataFrames not from `materialize`."""
    for df in dfs:
        _delete(_checkpoint_paths.pop(df, None))


@contextmanager
def releasing_steps() -> Iterator[None]:
    """On exit, delete the checkpoints that any thread of this process wrote during the block.

    Results are lazy and depend on those checkpoints, so write or show them inside the block.
    """
    existing_paths = set(_checkpoint_sessions)
    try:
        yield
    finally:
        for path in set(_checkpoint_sessions) - existing_paths:
            _delete(path)


def _delete(path: str | None) -> None:
    if spark := _checkpoint_sessions.pop(path, None):
        Location(spark, path).remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewell-"))
    return sc.getCheckpointDir()
