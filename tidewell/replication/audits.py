"""Data quality checks on the source collections, before and after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lower,
    split,
    when,
)

from tidewell.operators.frames import from_rows, union_labelled
from tidewell.plans.rules import violates_any, violated_rules
from tidewell.plans.shop import PLANS
from tidewell.session import run_in_parallel
from tidewell.sources.document_store import Collections
from tidewell.sources.schemas import get_key_column
from tidewell.storage.store import Store


def count_documents(collections: Collections) -> DataFrame:
    """Count documents, distinct keys (case-insensitive) and null keys per collection."""
    keys = {
        name: documents.select(lower(get_key_column(name)).alias("key"))
        for name, documents in collections.items()
    }
    counts = (
        union_labelled(keys, "source_table")
        .groupBy("source_table")
        .agg(
            count("*").alias("documents"),
            count_distinct("key").alias("distinct_keys"),
            count_if(isnull("key")).alias("keyless_documents"),
        )
    )
    return fill_missing_collections(collections, counts)


def quarantine_malformed(collections: Collections, quarantine: Store) -> DataFrame:
    """Quarantine malformed documents and report the invalid columns of each.

    Writes one quarantine dataset per collection, using the source schema plus
    `bad_columns`, so that repaired documents can be reloaded from it.
    """

    def quarantine_collection(name: str) -> DataFrame:
        rules = sorted(PLANS[name].shape_rules, key=lambda rule: rule.column)
        bad_columns = concat_ws(
            ",", *(when(rule.is_broken(), rule.column) for rule in rules)
        )
        invalid = (
            collections[name]
            .filter(violates_any(rules))
            .withColumn("bad_columns", bad_columns)
        )
        return quarantine.overwrite(name, invalid).select("doc_id", "bad_columns")

    quarantined = run_in_parallel(quarantine.spark, quarantine_collection, collections)
    quarantine.publish()
    return union_labelled(
        dict(zip(collections, quarantined, strict=True)), "source_table"
    )


def count_violations(collections: Collections) -> DataFrame:
    """Count violations of each table constraint, with the lowest `doc_id` as an example."""
    validation_results = {
        name: documents.select(
            "doc_id", violated_rules(PLANS[name].constraints).alias("broken")
        )
        for name, documents in collections.items()
    }
    label_parts = split(col("label"), ":")
    # Pre-aggregate by the set of violated rules before exploding to one row per rule.
    return (
        union_labelled(validation_results, "source_table")
        .groupBy("source_table", "broken")
        .agg(count("*").alias("documents"), F.min("doc_id").alias("doc_id"))
        .withColumn("label", explode(array_remove(split("broken", ","), "")))
        .groupBy(
            "source_table",
            label_parts[0].alias("column_name"),
            label_parts[1].alias("rule_name"),
        )
        .agg(
            F.sum("documents").alias("violations"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def fill_missing_collections(collections: Collections, counts: DataFrame) -> DataFrame:
    """Add a zero-filled row for each empty collection missing from `counts`."""
    names = from_rows(
        counts.sparkSession, [[name] for name in collections], "source_table STRING"
    )
    return names.join(counts, "source_table", "left").fillna(0)
