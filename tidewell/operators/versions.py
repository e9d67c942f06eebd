"""Per-key ranking, deduplication by version, and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, lit, lower, row_number

from tidewell.functions.columns import ColumnOrName, all_not_null
from tidewell.operators.frames import join_null_safe, union_all
from tidewell.sources.schemas import DOCUMENT_VERSION


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_no`.

    Spark applies a rank filter on both sides of the shuffle, so each task sends at most `limit`
    rows of a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {limit:d}")


def newest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `version_cols`, treating null as the lowest value."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in version_cols], 1
    ).drop("rank_no")


def lowercase_ids(documents: DataFrame) -> dict[str, Column]:
    """Return lowercased string id columns, because writers use inconsistent UUID casing."""
    return {
        name: lower(name)
        for name, dtype in documents.dtypes
        if name.endswith("_id") and dtype == "string"
    }


def get_all_versions(documents: DataFrame, *required_cols: str) -> DataFrame:
    """Return all stored versions whose `required_cols` are non-null, with ids lowercased."""
    return documents.filter(all_not_null(*required_cols)).withColumns(
        lowercase_ids(documents)
    )


def get_latest_versions(
    documents: DataFrame, key: str, **derived_cols: Column
) -> DataFrame:
    """Return the latest version of each document whose key is non-null, with ids lowercased.

    `derived_cols` are computed before deduplication to avoid shuffling arrays or strings that are
    needed only as their inputs.
    """
    return newest(
        get_all_versions(documents, key).withColumns(derived_cols),
        [key],
        DOCUMENT_VERSION,
    )


def apply_upserts(
    batches: Sequence[DataFrame],
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    by_key: bool = False,
) -> DataFrame:
    """Upsert one or more batches into the first (base) batch. Keys must be unique per batch.

    The highest `version_cols` value wins, and ties go to the later batch. Only rows with changed
    keys are ranked; the rest of the base passes through an anti join. With `by_key`, all rows are
    ranked in one shuffle instead, and stay partitioned for a join on the keys. In that mode, a
    single batch may contain all versions.
    """
    base, *changes = (
        batch.withColumn("_part", lit(index)) for index, batch in enumerate(batches)
    )
    if by_key:
        combined = union_all([base, *changes]).repartition(*keys)
        return newest(combined, keys, [*version_cols, "_part"]).drop("_part")
    changed_keys = union_all(changes).select(*keys)
    if version_cols:
        changes.append(join_null_safe(base, changed_keys, keys, "left_semi"))
    upserts = union_all(changes)
    if len(changes) > 1:
        upserts = newest(upserts, keys, [*version_cols, "_part"])
    return (
        join_null_safe(base, changed_keys, keys, "left_anti")
        .unionByName(upserts)
        .drop("_part")
    )
