"""Validate documents and transform them into rows according to a table plan.

Building a plan's column expressions takes many JVM calls, which a stream would repeat for every
micro-batch. The expressions are not bound to a DataFrame, so they are cached per plan.
"""

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tidewell.plans.rules import violates_any, violated_rules
from tidewell.plans.table import TablePlan
from tidewell.storage.store import ROUTE, ROWS

# Dataset stored alongside a table that holds its invalid documents.
QUARANTINE = "quarantine"

# Struct column describing a validation failure: `outcome`, `reason` and the full `document`.
FAULT = "_fault"

SKIPPED = "skipped"
REJECTED = "rejected"


def accepted_rows(plan: TablePlan, documents: DataFrame) -> DataFrame:
    """Return a row for every document that passes all rules, including superseded versions."""
    return documents.filter(_passes_all_rules(plan)).select(_row(plan)).select("_row.*")


def route_documents(plan: TablePlan, documents: DataFrame) -> DataFrame:
    """Return the latest row per key and every invalid document, using one scan and one shuffle.

    `ROUTE` names each record's destination dataset. Invalid documents have `FAULT` set and nulls in
    the table's columns. `_documents` counts the source documents aggregated into each record.
    Partial aggregation reduces the versions of a hot key before the shuffle.
    """
    return (
        documents.withColumns(_validation_columns(plan))
        .withColumn(FAULT, _fault())
        .withColumn("_row", when(isnull(FAULT), _row(plan)))
        .groupBy(_grouping_keys(plan))
        .agg(*_latest_entry_aggregates(plan))
        .selectExpr("entry._row.*", f"entry.{FAULT}", "_documents", ROUTE)
    )


def count_rejected(plan: TablePlan, documents: DataFrame) -> tuple[int, list[str]]:
    """Return the number of documents a load would reject and the constraints they violate."""
    faults = documents.withColumns(_validation_columns(plan)).select(
        _fault().alias(FAULT)
    )
    reason = when(col(f"{FAULT}.outcome") == REJECTED, col(f"{FAULT}.reason"))
    rejected_count, reasons = faults.agg(count(reason), collect_set(reason)).first()
    return rejected_count, rules_in(reasons)


def rules_in(reasons: Iterable[str]) -> list[str]:
    """Parse comma-separated failure reasons into a sorted list of distinct rule names."""
    return sorted({rule for reason in reasons for rule in reason.split(",")})


@lru_cache
def _passes_all_rules(plan: TablePlan) -> Column:
    return ~violates_any([*plan.shape_rules, *plan.constraints])


@lru_cache
def _row(plan: TablePlan) -> Column:
    computed = {name: column.alias(name) for name, column in plan.transform().items()}
    return struct(*(computed.get(name, name) for name in plan.stored_columns)).alias(
        "_row"
    )


@lru_cache
def _validation_columns(plan: TablePlan) -> dict[str, Column]:
    return {
        "_document": struct("*"),
        "_skipped_for": violated_rules(plan.shape_rules),
        "_rejected_for": violated_rules(plan.constraints),
    }


@lru_cache
def _fault() -> Column:
    def build_fault(outcome: str, reason: Column) -> Column:
        document = col("_document").alias("document")
        fault = struct(lit(outcome).alias("outcome"), reason.alias("reason"), document)
        return when(reason != "", fault)

    return coalesce(
        build_fault(SKIPPED, col("_skipped_for")),
        build_fault(REJECTED, col("_rejected_for")),
    )


@lru_cache
def _grouping_keys(plan: TablePlan) -> list[Column]:
    """Group valid rows by key, and invalid documents by their version columns to avoid skew.

    The key columns come first because Spark sorts fastest on a high-cardinality leading column.
    """
    is_invalid = isnotnull(FAULT)
    return [
        *(col(f"_row.{key}").alias(f"_key_{key}") for key in plan.keys),
        *(when(is_invalid, col(name)).alias(f"_bad_{name}") for name in plan.version),
        when(is_invalid, QUARANTINE).otherwise(ROWS).alias(ROUTE),
    ]


@lru_cache
def _latest_entry_aggregates(plan: TablePlan) -> list[Column]:
    latest_record = max_by(struct("_row", FAULT), struct(*plan.version))
    return [latest_record.alias("entry"), count("*").alias("_documents")]
