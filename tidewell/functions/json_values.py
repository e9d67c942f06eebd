"""Strict, type-aware access to JSON strings through Spark's VARIANT type.

In a variant, an explicit JSON null is a value, while a missing member is SQL null.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    substr,
    substring,
    trim,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tidewell.functions.columns import ColumnOrName
from tidewell.functions.text import matches, parse_decimal

# The document store exports timestamps as {"$date": "2025-01-31T08:15:00.250Z"}.
DATE_MEMBER = "$date"
UTC_INSTANT = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)Z\z"

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_TOKEN = rf"{_SCALAR}|[^ \t\n\r]"
_MEMBER = (
    rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_SCALAR}){_WHITESPACE}"
)
_FLAT_OBJECT = rf"\{{{_MEMBER}(?:,{_MEMBER})*+\}}"

# The JSON grammar as a pushdown automaton: maps the top stack symbol and the next token to the
# symbols that replace it. V expects a value, A and O the first entry of an array or object,
# a and o a subsequent entry, and K a key.
_VALUE_TRANSITIONS = {"text": "", "scalar": "", "[": "A", "{": "O"}
_GRAMMAR = {
    **{f"V{token}": symbols for token, symbols in _VALUE_TRANSITIONS.items()},
    **{f"A{token}": f"{symbols}a" for token, symbols in _VALUE_TRANSITIONS.items()},
    **{"A]": "", "a,": "Va", "a]": ""},
    **{"O}": "", "Otext": ":Vo", "::": "", "o,": "K", "o}": "", "Ktext": ":Vo"},
}

# Shorter input cannot exceed the parser's limits on nesting depth, number length or key length.
_PARSER_SAFE_LENGTH = 1000


def is_json(text: ColumnOrName) -> Column:
    """Check that a string is exactly one JSON value, regardless of nesting depth or number size.

    Flat objects are matched in a single regex pass without parsing. Long strings that Spark's
    parser rejects are revalidated against the grammar alone.
    """

    def consume_token(stack: Column, token: Column) -> Column:
        token_type = (
            when(token.rlike(r'(?s)\A".'), "text")
            .when(token.rlike(r"\A(?:\d|[-tfn].)"), "scalar")
            .otherwise(token)
        )
        symbols = try_element_at(grammar, concat(substring(stack, 1, 1), token_type))
        return concat(symbols, substr(stack, lit(2)))

    grammar = from_json(lit(json.dumps(_GRAMMAR)), "map<string, string>")
    final_stack = aggregate(
        regexp_extract_all(text, lit(_TOKEN), 0), lit("V"), consume_token
    )
    is_long_json = (octet_length(text) > _PARSER_SAFE_LENGTH) & final_stack.eqNullSafe(
        ""
    )
    return matches(text, _FLAT_OBJECT) | parse_json(text).isNotNull() | is_long_json


def parse_json(text: ColumnOrName, target_type: str = "variant") -> Column:
    """Parse exactly one JSON value as `target_type`, or return null if parsing or casting fails.

    Spark's parser stops after the first value and ignores trailing content. Only whitespace is
    valid after a value both inside an object and inside a single-element array, so the input is
    wrapped and parsed both ways.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(is_single_value, try_variant_get(wrapped, "$.value", target_type))


def object_type(field_names: Iterable[str]) -> str:
    """Build a DDL struct type of variant fields that accepts any JSON object and no other value."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in dict.fromkeys(field_names))}>"


def get_member(value: ColumnOrName, name: str, target_type: str = "variant") -> Column:
    """Return a top-level member, or null if it is missing or `value` is not an object."""
    return try_variant_get(value, f'$["{name}"]', target_type)


def type_name(value: ColumnOrName) -> Column:
    """Return the JSON type name: null, boolean, string, array, object or number."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_strings(value: Column) -> Column:
    """Cast a JSON array of strings and nulls to `array<string>`. Other values become null."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.cast("array<string>"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double. Other types, including numeric strings, become null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.cast("double"))


def as_lenient_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to a double, ignoring surrounding spaces."""
    return coalesce(as_number(value), parse_decimal(trim(as_string(value))))


def as_time(value: Column) -> Column:
    """Parse an exported date object as a UTC `timestamp_ntz`, or return null if it is invalid."""
    text = get_member(value, DATE_MEMBER, "string")
    return regexp_extract(text, UTC_INSTANT, 1).try_cast("timestamp_ntz")
