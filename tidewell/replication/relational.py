"""Mirror a replicated table to a relational database that supports JSON columns and upserts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, zeroifnull
from pyspark.sql.types import ArrayType, DecimalType, StructType, TimestampNTZType

from tidewell.functions.json_text import to_iso_json
from tidewell.plans.table import TablePlan
from tidewell.replication.load import RUN, last_run_no
from tidewell.sources.schemas import NATIVE_NAMES
from tidewell.storage.store import ROWS, Store

log = logging.getLogger(__name__)

JSON = "JSONB"

# Spark-to-database type mapping, for the types whose names differ.
_SQL_TYPES = {
    "string": "TEXT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "array": JSON,
    "struct": JSON,
}


@dataclass(frozen=True)
class RelationalTable:
    """An existing table, with a unique constraint on its keys, in a database such as PostgreSQL.

    Attributes:
        name: The table name, optionally schema-qualified.
        connect: DB-API connection factory. Called on the executors and excluded from `repr`.
        renamed: Maps Spark column names to database column names where they differ.
        placeholder: The database driver's parameter placeholder.
        batch_size: Maximum number of rows per transaction.
        connections: Maximum number of concurrent database connections.
    """

    name: str
    connect: Callable[[], Any] = field(repr=False)
    renamed: Mapping[str, str] = field(default_factory=dict)
    placeholder: str = "%s"
    batch_size: int = 1000
    connections: int = 16


def encode(rows: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Serialize array and struct columns to JSON with ISO timestamps for a relational table.

    Columns in `passthrough` are left unchanged.
    """
    json_columns = {
        column.name: to_iso_json(col(column.name), column.dataType, NATIVE_NAMES)
        for column in rows.schema
        if isinstance(column.dataType, ArrayType | StructType)
        and column.name not in passthrough
    }
    return rows.withColumns(json_columns)


def mirror(
    spark: SparkSession,
    plan: TablePlan,
    path: str,
    target: RelationalTable,
    checkpoint_path: str,
) -> None:
    """Upsert into `target` the rows loaded into the table at `path` since the last call.

    `checkpoint_path` records the last fully delivered load. The target's maximum change timestamp
    is not a safe checkpoint, because tasks commit in arbitrary order.
    """
    table = Store(spark, path)
    checkpoint = Store(spark, checkpoint_path)
    pending_rows = (
        table[ROWS].read().filter(col(RUN) > checkpoint.state.get("run_no", 0))
    )
    sent_count = upsert(encode(pending_rows.select(*plan.columns)), plan.keys, target)
    checkpoint.state["run_no"] = last_run_no(table)
    checkpoint.publish()
    log.info("sent %d rows to %s", sent_count, target.name)


def upsert(
    rows: DataFrame,
    keys: Sequence[str],
    target: RelationalTable,
    batch_column: str | None = None,
) -> int:
    """Upsert `rows` into `target` on `keys` and return the number of rows sent.

    `rows` must be unique by key, so tasks never block each other and retries are idempotent. Each
    batch is one statement in its own transaction. A batch ends at the target's `batch_size` or when
    the value of `batch_column` changes; that column is not written. Timestamps and decimals are
    sent as strings.
    """
    columns = [column for column in rows.schema if column.name != batch_column]
    names = [column.name for column in columns]
    prefix, row_placeholders, suffix = _upsert_parts(target, names, keys)
    connect = target.connect
    batch_size = target.batch_size

    # Nested functions are pickled by value, so executors do not need this package installed.
    def write_partition(chunks):
        records = (
            row
            for chunk in chunks
            for row in zip(*chunk.to_pydict().values(), strict=True)
        )
        with closing(connect()) as connection:
            for _, group in groupby(records, itemgetter(0)):
                while batch := list(islice(group, batch_size)):
                    statement = (
                        prefix + ", ".join([row_placeholders] * len(batch)) + suffix
                    )
                    values = [value for row in batch for value in row[1:]]
                    connection.cursor().execute(statement, values)
                    connection.commit()
                    yield pa.record_batch({"sent": [len(batch)]})

    batch_key = (
        col(batch_column) if batch_column else pmod(F.hash(*keys), target.connections)
    )
    string_casts = {
        column.name: col(column.name).cast("string")
        for column in columns
        if isinstance(column.dataType, TimestampNTZType | DecimalType)
    }
    return (
        rows.select(batch_key.alias("_batch"), *names)
        .withColumns(string_casts)
        .repartitionById(
            target.connections, (col("_batch") % target.connections).cast("int")
        )
        .sortWithinPartitions("_batch")
        .mapInArrow(write_partition, "sent BIGINT")
        .agg(zeroifnull(F.sum("sent")))
        .first()[0]
    )


def upsert_statement(
    target: RelationalTable, columns: Sequence[str], keys: Sequence[str]
) -> str:
    """Build a single-row upsert statement with one parameter per column."""
    return "".join(_upsert_parts(target, columns, keys))


def column_types(plan: TablePlan, schema: StructType) -> dict[str, str]:
    """Map each column to the closest database type, unless a rule specifies one."""
    rules = [rule for rule in (*plan.shape_rules, *plan.constraints) if rule.sql_type]
    type_overrides = {rule.column: rule.sql_type for rule in rules}
    return {
        column.name: type_overrides.get(column.name)
        or _SQL_TYPES.get(
            column.dataType.typeName(), column.dataType.simpleString().upper()
        )
        for column in schema
    }


def create_statement(
    plan: TablePlan, schema: StructType, name_mapping: Mapping[str, str]
) -> str:
    """Build a plan's `CREATE TABLE IF NOT EXISTS` statement, with primary key and constraints.

    Any column that has a rule is declared `NOT NULL`.
    """
    names = {
        column: quoted(name_mapping.get(column, column)) for column in schema.names
    }
    clauses = []
    for column, sql_type in column_types(plan, schema).items():
        rules = [
            rule
            for rule in (*plan.shape_rules, *plan.constraints)
            if rule.column == column
        ]
        checks = (
            f" CHECK ({names[column]} {rule.sql_check})"
            for rule in rules
            if rule.sql_check
        )
        clauses.append(
            f"{names[column]} {sql_type}{' NOT NULL' if rules else ''}{''.join(checks)}"
        )
    clauses.append(f"PRIMARY KEY ({', '.join(names[key] for key in plan.keys)})")
    return f"CREATE TABLE IF NOT EXISTS {quoted(plan.name)} ({', '.join(clauses)})"


def quoted(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def _upsert_parts(
    target: RelationalTable, columns: Sequence[str], keys: Sequence[str]
) -> tuple[str, str, str]:
    """Return an upsert's `INSERT` prefix, per-row placeholders and `ON CONFLICT` suffix."""
    table = ".".join(map(quoted, target.name.split(".")))
    names = {column: quoted(target.renamed.get(column, column)) for column in columns}
    update_columns = [name for column, name in names.items() if column not in keys]
    assignments = ", ".join(f"{name} = excluded.{name}" for name in update_columns)
    action = f"UPDATE SET {assignments}" if update_columns else "NOTHING"
    return (
        f"INSERT INTO {table} ({', '.join(names.values())}) VALUES ",
        f"({', '.join([target.placeholder] * len(names))})",
        f" ON CONFLICT ({', '.join(names[key] for key in keys)}) DO {action}",
    )
