"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.sources.schemas import TABLES, to_ddl


def at(text: str) -> datetime:
    """Parse a string such as `03-01 12:30` as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def uuid(number: int) -> str:
    """Return a deterministic UUID that contains letters and sorts in `number` order."""
    return f"abcdef00-0000-4000-8000-{number:012d}"


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema; missing values are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )


def raw_table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with the named raw table's schema; missing values are null."""
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(to_ddl(TABLES[name]))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and with a tolerance for floats."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        return _sort_key(
            sorted(value.values(), key=lambda item: isinstance(item, float))
        )
    if isinstance(value, list | tuple):
        return ("list", [_sort_key(item) for item in value])
    if value is None or value != value:
        return ("", str(value))
    return (type(value).__name__, value)


def _values_match(one, other) -> bool:
    if isinstance(one, dict) and isinstance(other, dict):
        return list(one) == list(other) and _values_match(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return type(one) is type(other) and one == other
