"""Strict string parsing and normalization."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from tidewell.functions.columns import ColumnOrName, as_column

UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
INTEGER = r"[+-]?\d++"
DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
WORD = r"[\p{L}\p{M}\p{N}]+"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_uuid(text: ColumnOrName) -> Column:
    """Check that the entire string is a hyphenated UUID (case-insensitive)."""
    return matches(text, UUID)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Other input becomes null."""
    return when(matches(text, INTEGER), as_column(text).try_cast("bigint"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse decimal notation as a double, or return null. A plain cast accepts `NaN` and `1f`."""
    return when(matches(text, DECIMAL), as_column(text).try_cast("double"))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(data).cast("string"))


def search_phrase(text: ColumnOrName) -> Column:
    """Lowercase and trim a string, collapsing whitespace to single spaces."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def lowercase_non_empty(texts: ColumnOrName) -> Column:
    """Drop null and empty strings from an array and lowercase the rest, preserving order."""
    return transform(F.filter(texts, lambda text: text != ""), lower)


def split_names(text: ColumnOrName) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty names."""
    names = transform(split(text, ","), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))


def words(text: ColumnOrName) -> Column:
    """Tokenize a string into lowercase alphanumeric words. Null becomes an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
