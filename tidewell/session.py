"""Spark session configuration required by the jobs, and a helper for running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULTS = {
    # Duplicate keys are valid JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Splitting a skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write to a table and its quarantine concurrently, without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "10",
}

# Session config is shared across threads, so only one at a time may apply temporary settings.
_settings_lock = RLock()


def configure_session(
    spark: SparkSession, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply `DEFAULTS` and `conf` without overriding existing settings. Called by readers."""
    _set_where_unset(spark, {**DEFAULTS, **(conf or {})})
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of a `with` block, without overriding existing settings."""
    with _settings_lock:
        applied_keys = _set_where_unset(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one job per item concurrently, so small tables use capacity left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _set_where_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
