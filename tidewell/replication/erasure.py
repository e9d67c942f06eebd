"""Erase dormant users from the tables and views, since replication never deletes rows."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tidewell.functions.times import timestamp
from tidewell.operators.frames import union_all
from tidewell.plans.views import VIEWS
from tidewell.replication.shaping import QUARANTINE
from tidewell.replication.tombstones import ERASED, user_digest, apply_tombstones
from tidewell.replication.views import from_table, rebuild_incremental_view
from tidewell.session import run_in_parallel
from tidewell.storage.scratch import materialize, release
from tidewell.storage.store import ROWS, Store

log = logging.getLogger(__name__)


def erase_dormant_users(
    tables: Mapping[str, Store], view_store: Store, cutoff: datetime
) -> list[str]:
    """Delete all rows and quarantined documents of the users last seen before `cutoff`.

    `tables` must contain every table with a `user_id`, keyed by name. Users with only null
    timestamps are not considered dormant. Both views are rebuilt from the remaining rows and
    published atomically. Every table stores tombstones, which prevent later loads from restoring
    the data and let a retry complete an interrupted erasure.

    Superseded files are deleted if these `Store` objects wrote them. Files from earlier jobs may
    still have readers, so their paths are returned: the erasure is complete once they are removed.
    """
    tombstones = materialize(_build_tombstones(list(tables.values()), cutoff))

    def erase_from_table(table: Store) -> None:
        table.overwrite(ERASED, tombstones)
        for name in ROWS, QUARANTINE:
            table.rewrite(name, apply_tombstones(table[name].read(), table))
        for view in VIEWS:
            rebuild_incremental_view(view, table)
        table.publish()

    run_in_parallel(view_store.spark, erase_from_table, tables.values())
    release(tombstones)
    for view in VIEWS:
        view_store.overwrite(view.name, from_table(view, tables[view.table.name]))
    view_store.publish()
    stale_paths = [
        path for store in (*tables.values(), view_store) for path in store.purge()
    ]
    for path in stale_paths:
        log.warning(
            "remove %s, which an earlier job wrote and may hold erased data", path
        )
    return stale_paths


def _build_tombstones(tables: list[Store], cutoff: datetime) -> DataFrame:
    """Return one tombstone per user who is dormant or already tombstoned in any table."""
    dormant_users = (
        union_all(
            table[ROWS].read().select("user_id", "last_modified") for table in tables
        )
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max("last_modified").alias("last_seen"))
        .filter(col("last_seen") < timestamp(cutoff))
        .select(user_digest(col("user_id")), timestamp(cutoff))
        .toDF("user_digest", "erased_before")
    )
    tombstones = union_all(
        [dormant_users, *(table[ERASED].read() for table in tables if ERASED in table)]
    )
    return tombstones.groupBy("user_digest").agg(
        F.max("erased_before").alias("erased_before")
    )
