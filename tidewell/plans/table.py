"""Configuration for loading source documents into a keyed table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from tidewell.plans.rules import Rule
from tidewell.sources.schemas import DOCUMENT_VERSION


@dataclass(frozen=True, eq=False)
class TablePlan:
    """Load configuration for one target table.

    Attributes:
        name: The table's name.
        columns: The table's columns in order.
        keys: The primary key columns.
        transform: Returns the derived columns by name; all others are copied from the source.
            They are evaluated only for documents that pass all rules. It is a function
            because columns cannot be built before a session exists.
        shape_rules: Structural validation rules. A document that fails one cannot be converted
            to a row and is *skipped*.
        constraints: Constraints on the target table. A document that violates one is
            *rejected*, which fails a strict load.
        version: The document columns that order the versions of a key. Together they identify a
            document. The first is the modification time.
        arrival: The arrival time column, if the source has one. The high-water mark then tracks
            it instead of the modification time, so late-arriving documents are not missed.
    """

    name: str
    columns: Sequence[str]
    keys: Sequence[str]
    transform: Callable[[], Mapping[str, Column]] = dict
    shape_rules: Sequence[Rule] = ()
    constraints: Sequence[Rule] = ()
    version: Sequence[str] = DOCUMENT_VERSION
    arrival: str | None = None

    def __post_init__(self):
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(f"The keys of {self.name} must be among its columns")

    @property
    def stored_columns(self) -> list[str]:
        """The table's columns, followed by the metadata columns needed for loading."""
        return list(dict.fromkeys([*self.columns, *self.version, self.mark_column]))

    @property
    def changed_at(self) -> str:
        """The name of the modification time column."""
        return self.version[0]

    @property
    def mark_column(self) -> str:
        """The name of the column tracked by the high-water mark."""
        return self.arrival or self.changed_at
