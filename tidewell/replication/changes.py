"""Export the ordered change log and rebuild the history that upserts overwrite."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, equal_null, lit, struct

from tidewell.functions.times import timestamp
from tidewell.operators.ordered import (
    first_after,
    last_before,
    sum_before,
    with_row_number,
    with_running,
)
from tidewell.operators.versions import newest, get_all_versions
from tidewell.sources.schemas import DOCUMENT_VERSION
from tidewell.storage.store import save


def export_changes(
    documents: DataFrame, high_water_mark: datetime, path: str, batch_size: int = 1000
) -> DataFrame:
    """Export the changes after `high_water_mark` for a database to apply sequentially.

    `apply_no` numbers changes from 1 in version order, so the last write per key wins. `batch_no`
    groups them into commit batches. The source's internal `doc_id` is returned but not written.
    The store at `path` has one dataset per high-water mark, named by its ISO timestamp and
    overwritten on rerun.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    changes = documents.filter(col("last_modified") > timestamp(high_water_mark))
    numbered = with_row_number(
        changes, DOCUMENT_VERSION, "apply_no", task_per_slice=False
    ).select(
        "apply_no",
        ceil(col("apply_no") / batch_size).alias("batch_no"),
        *changes.columns
    )
    save(numbered.drop("doc_id"), path, high_water_mark.isoformat())
    return numbered


def build_state_history(
    documents: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_columns` for each key.

    Validity periods are contiguous and numbered from 1; the current one has a null `valid_to`.
    Versions with the same modification time are deduplicated by keeping the highest `doc_id`.
    """
    versions = get_all_versions(documents, key, "last_modified")
    states = newest(versions, [key, "last_modified"], ["doc_id"]).select(
        key,
        col("last_modified").alias("valid_from"),
        struct(*tracked_columns).alias("state"),
    )
    transitions = (
        with_running(states, [key], ["valid_from"], previous=last_before("state"))
        .filter(~equal_null("state", "previous"))
        .select(*states.columns, lit(1).alias("turn"))
    )
    periods = with_running(
        transitions,
        [key],
        ["valid_from"],
        earlier=sum_before("turn"),
        valid_to=first_after("valid_from"),
    )
    period_no = (col("earlier") + 1).cast("int")
    return periods.select(
        key, period_no.alias("period_no"), "state.*", "valid_from", "valid_to"
    )
