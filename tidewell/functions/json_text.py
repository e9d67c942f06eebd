"""Serialize values to JSON and compare JSON strings by value."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

from tidewell.functions.times import iso_text

# Matches a string, a number, or a sequence of any other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++'

# Matches a number that may lose precision as a variant: one with an exponent or too many digits.
_INEXACT_NUMBER = r"(?:\A|[:,\[])\s*+-?(?:[\d.]++[eE]|[\d.]{38})"

# Within a string, matches an escaped surrogate pair, any other escape sequence, or unescaped text.
_STRING_PART = r"(?i)\\ud[89ab]..\\ud[c-f]..|\\u....|\\.|[^\\]++"
_SURROGATE = r"(?i)\\ud[89a-f]"


def to_iso_json(
    value: Column, data_type: DataType, aliases: Mapping[str, str]
) -> Column:
    """Serialize an array or struct to JSON with ISO timestamps and fields renamed by `aliases`."""
    return to_json(
        _format_iso_timestamps(value, data_type, aliases), {"ignoreNullFields": "false"}
    )


def normal_form(text: Column) -> Column:
    """Canonicalize valid JSON by sorting keys, normalizing escapes and removing whitespace.

    Input that a variant might not represent exactly, or at all, is returned unchanged.
    """
    is_lossless = ~text.rlike(f"{_INEXACT_NUMBER}|{_SURROGATE}")
    return coalesce(when(is_lossless, to_json(try_parse_json(text))), text)


def equality_key(text: Column) -> Column:
    """Build a key that is equal for two valid JSON strings if and only if their values are equal.

    A variant normalizes key order, whitespace and escapes, but distinguishes `500` from `5e2` and
    rounds long numbers. Numbers are therefore first encoded as strings of their exact value, and
    every string is tagged with its original type. JSON nested too deeply for a variant is compared
    token by token.
    """

    def tag_token(token: Column) -> Column:
        string = concat(lit('"s'), _escape_lone_surrogates(substr(token, lit(2))))
        number = concat(lit('"n'), _normalize_number(token), lit('"'))
        is_number = token.rlike(r"\A[-\d]")
        other = translate(token, " \t\n\r", "")
        return (
            when(token.startswith('"'), string).when(is_number, number).otherwise(other)
        )

    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    tagged_json = array_join(transform(tokens, tag_token), "")
    return coalesce(to_json(try_parse_json(tagged_json)), tagged_json)


def _escape_lone_surrogates(string: Column) -> Column:
    """Encode each lone surrogate, which UTF-8 cannot represent, as NUL followed by its hex code.

    NUL itself is encoded the same way to avoid collisions.
    """

    def escape_part(part: Column) -> Column:
        escaped = concat(lit("\\u0000"), lower(substr(part, lit(3))))
        return when(part.rlike(rf"\A(?:\\u0000|{_SURROGATE}..)\z"), escaped).otherwise(
            part
        )

    parts = transform(regexp_extract_all(string, lit(_STRING_PART), 0), escape_part)
    return when(string.contains("\\u"), array_join(parts, "")).otherwise(string)


def _format_iso_timestamps(
    value: Column, data_type: DataType, aliases: Mapping[str, str]
) -> Column:
    match data_type:
        case TimestampNTZType():
            return iso_text(value)
        case ArrayType(elementType=element_type):
            return transform(
                value, lambda item: _format_iso_timestamps(item, element_type, aliases)
            )
        case StructType():
            fields = []
            for field in data_type:
                converted = _format_iso_timestamps(
                    value[field.name], field.dataType, aliases
                )
                fields.append(converted.alias(aliases.get(field.name, field.name)))
            return when(value.isNotNull(), struct(*fields))
    return value


def _normalize_number(token: Column) -> Column:
    """Normalize a number token to its sign, significant digits and base-10 exponent."""
    sign = regexp_extract(token, r"\A-?", 0)
    digits = regexp_replace(token, r"\A[-0.]+|[.]|[eE].*", "")
    fraction = regexp_extract(token, r"[.](\d+)", 1)
    exponent = regexp_extract(concat(token, lit("e0")), r"[eE]([+-]?\d+)", 1)
    power = exponent.try_cast("decimal(30, 0)") + length(digits) - length(fraction)
    normalized = concat(sign, rtrim(digits, lit("0")), lit("e"), power.cast("string"))
    return when(digits == "", "0").otherwise(coalesce(normalized, token))
