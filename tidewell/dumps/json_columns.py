"""Profile, normalize and export nested values as JSON strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    from_json,
    isnotnull,
    json_array_length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from tidewell.functions import json_values as js
from tidewell.functions.columns import prevent_inlining
from tidewell.functions.json_text import equality_key, normal_form, to_iso_json
from tidewell.functions.text import is_finite
from tidewell.operators.versions import get_latest_versions
from tidewell.sources.schemas import NATIVE_NAMES
from tidewell.storage.scratch import materialize


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the frequency of each top-level field and JSON type per collection."""
    is_date = js.get_member("value", js.DATE_MEMBER).isNotNull()
    json_type = when(is_date, "date").otherwise(js.type_name("value"))
    document = prevent_inlining(js.parse_json("line_text", "map<string, variant>"))
    members = posexplode_outer("document").alias("position", "field_name", "value")
    # Count each object once: at its first member, or at the null row emitted for an empty object.
    object_count = count_if(zeroifnull("position") == 0)
    counts = materialize(
        lines.withColumn("document", document)
        .filter(isnotnull("document"))
        .select("collection_name", members)
        .groupBy("collection_name", "field_name", json_type.alias("json_type"))
        .agg(count("*").alias("line_count"), object_count.alias("objects"))
    )
    totals = counts.groupBy("collection_name").agg(F.sum("objects").alias("total"))
    return (
        counts.filter(isnotnull("field_name"))
        .join(totals, "collection_name")
        .withColumn("share", col("line_count") / col("total"))
        .drop("objects", "total")
    )


def group_equal_json(df: DataFrame, column: str) -> DataFrame:
    """Group documents by the JSON value in `column`, regardless of how it is serialized.

    Each distinct string is parsed once. SQL null is treated as JSON null, and invalid JSON is
    excluded.
    """
    distinct_texts = df.groupBy(coalesce(column, lit("null")).alias("text")).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    key_if_valid = when(js.is_json("text"), array(equality_key(col("text"))))
    return (
        distinct_texts.withColumn("value", explode(key_if_valid))
        .groupBy("value")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.sum("copies").alias("documents"),
            count("*").alias("spellings"),
            normal_form(min_by("text", "doc_id")).alias("canonical"),
        )
        .drop("value")
    )


def write_price_histories(price_docs: DataFrame, path: str) -> None:
    """Write one JSON line per product, with `price_changes` serialized for a JSON column.

    Dates use ISO 8601 format. A history is excluded entirely if it has a missing value or a
    non-finite price, which JSON cannot represent.
    """
    is_valid = forall(
        "price_changes",
        lambda item: item["price_date"].isNotNull() & is_finite(item["price"]),
    )
    array_type = price_docs.schema["price_changes"].dataType
    changes_json = to_iso_json(col("price_changes"), array_type, NATIVE_NAMES)
    valid_histories = get_latest_versions(price_docs, "product_id").filter(is_valid)
    valid_histories.select(
        "product_id", changes_json.alias("price_changes")
    ).write.json(path)


def read_price_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_price_histories` and return one row per price change."""
    changes = from_json("price_changes", "ARRAY<STRUCT<date: STRING, price: DOUBLE>>")
    return (
        spark.read.json(
            path, "product_id STRING, price_changes STRING", mode="FAILFAST"
        )
        .withColumn("array_length", json_array_length("price_changes"))
        .select(
            "product_id",
            "array_length",
            posexplode(changes).alias("position", "change"),
        )
        .select(
            "product_id",
            (col("position") + 1).alias("element_no"),
            "array_length",
            col("change.date").alias("date_text"),
            col("change.date").cast("timestamp_ntz").alias("price_date"),
            "change.price",
        )
    )
