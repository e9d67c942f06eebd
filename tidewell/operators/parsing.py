"""Extraction of multiple fields from a JSON string column with a single parse."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tidewell.functions import json_values as js
from tidewell.functions.columns import prevent_inlining


def with_json_fields(
    df: DataFrame,
    column: str,
    field_names: Sequence[str],
    convert: Callable[[Column], Column] = js.as_string,
) -> DataFrame:
    """Add `is_object` and a column for each named top-level field of the JSON in `column`.

    A field is null unless the string is exactly one JSON object containing that field, with a type
    that `convert` accepts. Streaming DataFrames are also supported.
    """
    parsed = prevent_inlining(js.parse_json(column, js.object_type(field_names)))
    fields = (convert(col("_object")[name]).alias(name) for name in field_names)
    return df.withColumn("_object", parsed).select(
        *df.columns, isnotnull("_object").alias("is_object"), *fields
    )
