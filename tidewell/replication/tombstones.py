"""Tombstones that prevent later loads from reingesting the data of erased users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, sha2, unhex

from tidewell.replication.shaping import FAULT
from tidewell.storage.store import Store

# Per-table tombstone dataset with each erased user's `user_digest` and `erased_before` cutoff.
ERASED = "erased"


def user_digest(user_id: Column) -> Column:
    """Hash a user ID for use in a tombstone, which must not store the raw ID."""
    return unhex(sha2(lower(user_id), 256))


def apply_tombstones(records: DataFrame, table: Store) -> DataFrame:
    """Filter out rows and quarantine records that match one of the table's tombstones.

    A tombstone matches a user's records whose timestamp is null or before its cutoff, so newer data
    from a returning user is still replicated.
    """
    if ERASED not in table:
        return records

    def resolve_field(name: str) -> Column:
        paths = {name: name, FAULT: f"{FAULT}.document.{name}"}
        return coalesce(
            *(path for column, path in paths.items() if column in records.columns)
        )

    before_cutoff = coalesce(
        resolve_field("last_modified") < col("erased_before"), lit(True)
    )
    is_erased = (
        user_digest(resolve_field("user_id")) == col("user_digest")
    ) & before_cutoff
    return records.join(table[ERASED].read(), is_erased, "left_anti")
