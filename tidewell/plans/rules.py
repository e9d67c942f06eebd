"""Validation rules that a document must pass to be loaded."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, length, when

from tidewell.functions.columns import any_of, is_true
from tidewell.functions.json_values import is_json
from tidewell.functions.text import is_uuid


@dataclass(frozen=True)
class Rule:
    """A named validation rule for one column. A value passes if `is_broken_by` is false or null.

    A relational table enforces the rule through the column's `sql_type` or through `sql_check`,
    the part of a CHECK condition that follows the column name.
    """

    column: str
    name: str
    is_broken_by: Callable[[Column], Column]
    sql_type: str | None = None
    sql_check: str | None = None

    def is_broken(self) -> Column:
        """Return a predicate that is true for documents violating this rule."""
        return self.is_broken_by(col(self.column))


def violates_any(rules: Iterable[Rule]) -> Column:
    """Return whether a document violates at least one rule. The result is never null."""
    return is_true(any_of(rule.is_broken() for rule in dict.fromkeys(rules)))


def violated_rules(rules: Iterable[Rule]) -> Column:
    """Return violations as comma-separated `column:rule` labels, or an empty string if none."""
    labels = (when(rule.is_broken(), f"{rule.column}:{rule.name}") for rule in rules)
    return concat_ws(",", *labels)


def not_null(column: str) -> Rule:
    """Require a non-null value."""
    return Rule(column, "not_null", isnull)


def valid_uuid(column: str) -> Rule:
    """Require a hyphenated UUID (case-insensitive)."""
    return Rule(column, "uuid", lambda text: ~is_uuid(text), sql_type="UUID")


def max_length(column: str, max_chars: int) -> Rule:
    """Require at most `max_chars` characters. Longer strings are never truncated to fit."""
    sql_type = f"VARCHAR({max_chars:d})"
    return Rule(column, "length", lambda text: length(text) > max_chars, sql_type)


def in_range(column: str, min_value: int, max_value: int) -> Rule:
    """Require a number between `min_value` and `max_value`, inclusive."""
    check = f"BETWEEN {min_value:d} AND {max_value:d}"
    return Rule(
        column,
        "range",
        lambda number: ~number.between(min_value, max_value),
        sql_check=check,
    )


def convertible(column: str, name: str, convert: Callable[[Column], Column]) -> Rule:
    """Require `convert`, which returns null on failure, to succeed for non-null values."""
    return Rule(column, name, lambda value: value.isNotNull() & convert(value).isNull())


def valid_json(column: str) -> Rule:
    """Require non-null strings to contain exactly one JSON value."""
    return Rule(
        column, "json", lambda text: text.isNotNull() & ~is_json(text), sql_type="JSONB"
    )
