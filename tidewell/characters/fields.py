"""Map the eleven string fields of CSV records and messages to the character table's columns."""

from pyspark.sql import Column

from tidewell.functions.columns import as_column
from tidewell.functions.text import parse_decimal, parse_integer
from tidewell.sources.schemas import CHARACTER, CHARACTER_FIELDS, DOUBLE, LONG, TEXT

_PARSERS = {LONG: parse_integer, DOUBLE: parse_decimal, TEXT: as_column}


def typed_columns() -> dict[str, Column]:
    """Return a parsing expression for each table column. Invalid numbers become null."""
    return {
        column: _PARSERS[sql_type](field)
        for (column, sql_type), field in zip(
            CHARACTER.items(), CHARACTER_FIELDS, strict=True
        )
    }
