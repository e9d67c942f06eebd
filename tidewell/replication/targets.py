"""Replicate the seven collections directly to a relational database or a file-based target."""

import logging
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from importlib import import_module
from itertools import pairwise
from typing import Any
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidewell.functions.times import iso_text
from tidewell.operators.frames import empty, from_rows, union_labelled
from tidewell.operators.ordered import with_row_number
from tidewell.plans.shop import PLANS
from tidewell.plans.table import TablePlan
from tidewell.replication import relational
from tidewell.replication.load import RUN, declare_quarantine, run_columns
from tidewell.replication.relational import RelationalTable, quoted
from tidewell.replication.shaping import (
    FAULT,
    QUARANTINE,
    accepted_rows,
    route_documents,
)
from tidewell.session import run_in_parallel
from tidewell.sources.document_store import Collections
from tidewell.sources.endpoint import Endpoint
from tidewell.sources.schemas import NATIVE_NAMES, TABLES, TEXT, to_ddl
from tidewell.storage.scratch import HIGH_COMPRESSION_CODEC
from tidewell.storage.store import ROUTE, ROWS, Store

log = logging.getLogger(__name__)

BATCH_SIZES = dict.fromkeys(PLANS, 1000) | {"session_docs": 2000}

# Outbox dataset holding the last sent version of each row, with its run and batch numbers.
_SENT = "sent"


@dataclass(frozen=True)
class TargetTable:
    """A plan's table definition, using target column names and JSON strings for nested values."""

    name: str
    key: str
    schema: StructType
    sql_types: dict[str, str]
    definition: str

    @classmethod
    def of(cls, spark: SparkSession, collection: str) -> "TargetTable":
        """Build the target table definition for a collection."""
        plan = PLANS[collection]
        rows = accepted_rows(plan, empty(spark, to_ddl(TABLES[collection]))).select(
            *plan.columns
        )
        types = relational.column_types(plan, rows.schema)
        return cls(
            name=plan.name,
            key=plan.keys[0],
            schema=_encode_rows(plan, rows).schema.toNullable(),
            sql_types={
                NATIVE_NAMES.get(name, name): sql_type
                for name, sql_type in types.items()
            },
            definition=relational.create_statement(plan, rows.schema, NATIVE_NAMES),
        )


@dataclass(frozen=True)
class FolderTarget:
    """A file-based alternative to the database target, with one keyed store per table."""

    spark: SparkSession
    path: str

    def create(self, table: TargetTable) -> None:
        """Create the table if it does not exist."""
        store = self._store(table)
        if ROWS not in store:
            store.declare(ROWS, table.schema, [table.key])
            store.state["definition"] = table.definition
            store.publish()

    def high_water_mark(self, table: TargetTable) -> object:
        """Return the table's maximum change timestamp, or None if it is empty."""
        mark = _get_high_water_mark(self._store(table))
        return datetime.fromisoformat(mark) if mark else None

    def send(self, table: TargetTable, batches: DataFrame) -> None:
        """Upsert rows tagged with `batch_no` and publish the new high-water mark with them."""
        store = self._store(table)
        observation = Observation()
        prev_mark = lit(_get_high_water_mark(store)).cast("timestamp_ntz")
        mark = (
            greatest(F.max("last_modified"), prev_mark)
            .cast("string")
            .alias("high_water_mark")
        )
        store.append(ROWS, batches.drop("batch_no").observe(observation, mark))
        store.state.update(observation.get, marked_folders=store[ROWS].folders)
        store.publish()

    def read(self, table: TargetTable) -> DataFrame:
        """Read the table's rows."""
        return self._store(table)[ROWS].read_by_key()

    def _store(self, table: TargetTable) -> Store:
        return Store(self.spark, f"{self.path}/{table.name}", HIGH_COMPRESSION_CODEC)


@dataclass(frozen=True)
class DatabaseTarget:
    """A database target such as PostgreSQL. See `RelationalTable` for the attributes."""

    spark: SparkSession
    connect: Callable[[], Any] = field(repr=False)
    placeholder: str = "%s"
    connections: int = 4

    def create(self, table: TargetTable) -> None:
        """Create the table if it does not exist."""
        with closing(self.connect()) as connection:
            connection.cursor().execute(table.definition)
            connection.commit()

    def high_water_mark(self, table: TargetTable) -> object:
        """Return the table's maximum change timestamp, or None if it is empty."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT max(last_modified) FROM {quoted(table.name)}")
            return cursor.fetchone()[0]

    def send(self, table: TargetTable, batches: DataFrame) -> None:
        """Upsert rows tagged with `batch_no`, using one statement and one transaction per batch."""
        size = max(BATCH_SIZES.values())
        sink = RelationalTable(
            table.name, self.connect, {}, self.placeholder, size, self.connections
        )
        relational.upsert(batches, [table.key], sink, batch_column="batch_no")

    def read(self, table: TargetTable) -> DataFrame:
        """Read the table, partitioning the UUID key space into one equal range per connection."""
        connect, names = self.connect, table.schema.names
        query = (
            f"SELECT {', '.join(f'CAST({quoted(name)} AS TEXT)' for name in names)}"
            f" FROM {quoted(table.name)}"
            f" WHERE {quoted(table.key)} BETWEEN {self.placeholder} AND {self.placeholder}"
        )

        def read_partition(batches):
            for bounds in (row for batch in batches for row in batch.to_pylist()):
                with closing(connect()) as connection:
                    cursor = connection.cursor()
                    cursor.execute(query, list(bounds.values()))
                    while rows := cursor.fetchmany(10_000):
                        columns = [
                            pa.array(column, pa.string()) for column in zip(*rows)
                        ]
                        yield pa.record_batch(columns, names)

        splits = [2**128 * i // self.connections for i in range(self.connections + 1)]
        bounds = [
            (str(UUID(int=start)), str(UUID(int=end - 1)))
            for start, end in pairwise(splits)
        ]
        key_ranges = from_rows(self.spark, bounds, "low STRING, high STRING")
        raw = key_ranges.mapInArrow(read_partition, to_ddl(dict.fromkeys(names, TEXT)))
        return raw.select(
            *(col(column.name).cast(column.dataType) for column in table.schema)
        )


Target = FolderTarget | DatabaseTarget


def open_target(spark: SparkSession, endpoint: Endpoint) -> Target:
    """Return a `FolderTarget` if the endpoint has a path, otherwise a `DatabaseTarget`.

    For a database, `endpoint.format` names the DB-API driver module.
    """
    if endpoint.path:
        return FolderTarget(spark, endpoint.path)
    module = import_module(endpoint.format)
    placeholder = "?" if module.paramstyle == "qmark" else "%s"
    return DatabaseTarget(
        spark, partial(module.connect, **endpoint.options), placeholder
    )


def mirror_collections(collections: Collections, target: Target, work_dir: str) -> None:
    """Create any missing target tables and upsert the documents above each one's high-water mark.

    Rows are batched in order of change timestamp and key. `work_dir` holds each table's outbox,
    with its quarantine and sent rows. Tasks commit batches in arbitrary order, so an interrupted
    run is replayed in full before the high-water mark is read.
    """

    def mirror_collection(name: str) -> None:
        plan = PLANS[name]
        table = TargetTable.of(target.spark, name)
        outbox = Store(target.spark, f"{work_dir}/{table.name}", HIGH_COMPRESSION_CODEC)
        target.create(table)
        _send_batches(outbox, target, table)
        documents = collections[name]
        if (mark := target.high_water_mark(table)) is not None:
            changed_at = col(plan.changed_at)
            is_new = changed_at > lit(str(mark)).cast("timestamp_ntz")
            documents = documents.filter(is_new | changed_at.isNull())
        _stage_batches(plan, documents, outbox, BATCH_SIZES[name])
        _send_batches(outbox, target, table)

    run_in_parallel(target.spark, mirror_collection, collections)


def read_mirrored(target: Target, work_dir: str) -> DataFrame:
    """Read every target row as `row_json`, with the run and batch that last wrote it."""

    def read_as_json(name: str) -> DataFrame:
        table = TargetTable.of(target.spark, name)
        json_fields = []
        for column, sql_type in table.sql_types.items():
            value = iso_text(column) if sql_type == "TIMESTAMP" else col(column)
            if sql_type != relational.JSON:
                value = regexp_extract(to_json(array(value)), r"(?s)\[(.*)\]", 1)
            json_fields.append(concat(lit(f'"{column}":'), value))
        sent_rows = Store(target.spark, f"{work_dir}/{table.name}")[_SENT].read_by_key()
        # Merging upserts already sorts by key, so a broadcast join would only add a job.
        batches = sent_rows.select(table.key, RUN, "batch_no").hint("merge")
        rows = target.read(table).join(batches, table.key, "left")
        return rows.select(
            col(table.key).alias("row_key"),
            "last_modified",
            col(RUN).alias("run_no"),
            "batch_no",
            concat(lit("{"), concat_ws(",", *json_fields), lit("}")).alias("row_json"),
        )

    return union_labelled({name: read_as_json(name) for name in PLANS}, "source_table")


def _stage_batches(
    plan: TablePlan, documents: DataFrame, outbox: Store, batch_size: int
) -> None:
    """Write a run's batches and invalid documents to the outbox in one pass, then publish them."""
    run_no = outbox.state.get("run_no", 0) + 1
    routed = _encode_rows(plan, route_documents(plan, documents), FAULT)
    # Invalid documents have a null change timestamp and key here. Sort them last so they do not
    # count toward a batch, and salt them with a hash to avoid skew.
    salt = when(isnotnull(FAULT), xxhash64(FAULT)).alias("spread")
    order = [asc_nulls_last(plan.changed_at), *plan.keys, "spread"]
    numbered = with_row_number(
        routed.select("*", salt), order, "place", task_per_slice=False
    )
    records = numbered.select(
        *routed.columns,
        ceil(col("place") / batch_size).alias("batch_no"),
        when(isnull(FAULT), _SENT).otherwise(QUARANTINE).alias(ROUTE),
    ).withColumns(run_columns(run_no))
    declare_quarantine(records.schema, outbox)
    batches = records.select(*routed.columns, RUN, "batch_no").drop(FAULT)
    outbox.declare(_SENT, batches.schema, plan.keys)
    written = outbox.append_routed(records, [_SENT, QUARANTINE])
    outbox.state.update(run_no=run_no, is_delivered=not written[_SENT].folders)
    outbox.publish()


def _send_batches(outbox: Store, target: Target, table: TargetTable) -> None:
    """Send the last run's batches from the latest outbox folder, unless all were delivered."""
    if not outbox.state.get("is_delivered", True):
        run_no = outbox.state["run_no"]
        pending = replace(outbox[_SENT], folders=outbox[_SENT].folders[-1:])
        target.send(table, pending.read_unmerged().filter(col(RUN) == run_no).drop(RUN))
        outbox.state["is_delivered"] = True
        outbox.publish()
        log.info("%s: run %d has arrived", table.name, run_no)


def _get_high_water_mark(table: Store) -> str | None:
    """Return a folder target's high-water mark as a string.

    The rows are scanned only if they have changed since the last send.
    """
    if table[ROWS].folders == table.state.get("marked_folders", []):
        return table.state.get("high_water_mark")
    return (
        table[ROWS]
        .read_unmerged()
        .agg(F.max("last_modified").cast("string"))
        .first()[0]
    )


def _encode_rows(plan: TablePlan, rows: DataFrame, *passthrough: str) -> DataFrame:
    encoded = relational.encode(rows.select(*plan.columns, *passthrough), passthrough)
    return encoded.withColumnsRenamed(NATIVE_NAMES)
