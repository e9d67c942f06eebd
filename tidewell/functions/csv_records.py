"""Parse and validate CSV records whose quotes are escaped by doubling, never by a backslash."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_csv, lit, regexp_extract, when

from tidewell.functions.columns import ColumnOrName
from tidewell.functions.text import matches

# With the default `charToEscapeQuoteEscaping`, Spark drops NUL characters from quoted fields.
DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_STRICT_FIELD = rf'(?:{_OPEN_QUOTED}"|[^",]*+)'
_LENIENT_FIELD = rf'(?:{_OPEN_QUOTED}"|(?!"))[^,]*+'


def split_record(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings, assigning `field_names` by position.

    Empty and missing fields are null, extra fields are dropped, and an unclosed quoted field
    extends to the end of the line.
    """
    prefix_pattern = f"(?:{_LENIENT_FIELD},){{0,{len(field_names) - 1}}}+"
    has_unclosed_quote = matches(line, prefix_pattern + _OPEN_QUOTED)
    # Drop extra fields before parsing, since a line with thousands of them would fail the job.
    named_fields = regexp_extract(line, rf"\A{prefix_pattern}{_LENIENT_FIELD}", 0)
    record = when(has_unclosed_quote, concat(line, lit('"'))).otherwise(named_fields)
    return from_csv(
        record, ", ".join(f"`{name}` STRING" for name in field_names), DIALECT
    )


def is_well_quoted(line: ColumnOrName) -> Column:
    """Check that quotes only enclose entire fields or appear doubled inside quoted fields."""
    return matches(line, f"{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+")


def has_field_count(line: ColumnOrName, count: int) -> Column:
    """Check that a line is correctly quoted and has exactly `count` fields."""
    return matches(line, f"{_STRICT_FIELD}(?:,{_STRICT_FIELD}){{{count - 1}}}")
