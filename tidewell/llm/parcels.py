"""Shuffle large numbers of small fixed-size entries between numbered shards as packed rows.

Spark's per-row overhead is about 40 bytes, while a fingerprint takes only 4. Each shard therefore
sends one packed row (a *parcel*) per receiver, with arrays stored in binary columns. When there are
so many shards that these rows would be nearly empty, they are sent to groups of receivers instead
and repacked in an intermediate relay stage.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tidewell.llm.arrays import to_binary_array, flatten_bytes, run_offsets

MAX_DIRECT_SHARDS = 2**15


@dataclass(frozen=True)
class Parcels:
    """Layout of a packed shuffle: the entry `columns` and number of shards per relay `group`."""

    columns: Mapping[str, type]
    group: int

    @classmethod
    def between(cls, n_shards: int, **columns: type) -> "Parcels":
        """Create a shuffle layout for `n_shards` shards and the given NumPy column dtypes."""
        return cls(
            columns, 1 if n_shards <= MAX_DIRECT_SHARDS else math.isqrt(n_shards)
        )

    @property
    def schema(self) -> str:
        """Packed row schema. `slot` indexes the receiver group, or the sender group after relay."""
        binary_fields = (f"{name} BINARY" for name in ("slot", *self.columns))
        return ", ".join(["to BIGINT", "sender BIGINT", *binary_fields])

    def pack(
        self, sender: int, receivers: np.ndarray, **entries: np.ndarray
    ) -> pa.Table:
        """Pack one shard's entries into rows, preserving their order for each receiver."""
        return self._rows(sender, *np.divmod(receivers, self.group), entries)

    def deliver(self, df: DataFrame) -> GroupedData:
        """Group packed rows by receiver (the `to` column), relaying them first if needed."""
        if self.group > 1:
            with_origin = df.withColumn(
                "origin", col("sender") - col("sender") % self.group
            )
            grouped = with_origin.groupBy("to", "origin")
            df = grouped.applyInArrow(lambda table: self._relay(table), self.schema)
        return df.groupBy("to")

    def unpack(self, table: pa.Table) -> dict[str, np.ndarray]:
        """Unpack shuffled rows into one array per column, plus each entry's `sender`."""
        senders, slots, entries = self._open(table)
        return entries | {"sender": senders + slots}

    def _relay(self, table: pa.Table) -> pa.Table:
        senders, slots, entries = self._open(table)
        base_sender = table["origin"][0].as_py()
        base_receiver = table["to"][0].as_py() * self.group
        return self._rows(
            base_sender,
            base_receiver + slots.astype(np.int64),
            senders - base_sender,
            entries,
        )

    def _rows(
        self, sender: int, to: np.ndarray, slots: np.ndarray, entries: Mapping
    ) -> pa.Table:
        order = np.argsort(to, kind="stable")
        offsets = run_offsets(to[order])
        to = to[order[offsets[:-1]]].astype(np.int64)
        values = {"slot": slots, **entries}
        packed = {
            name: to_binary_array(values[name].astype(dtype)[order], offsets)
            for name, dtype in {"slot": np.uint16, **self.columns}.items()
        }
        return pa.table({"to": to, "sender": np.full(len(to), sender), **packed})

    def _open(
        self, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        slots, offsets = flatten_bytes(table["slot"].combine_chunks())
        senders = np.repeat(
            table["sender"].to_numpy().astype(np.uint64), np.diff(offsets) // 2
        )
        entries = {
            name: flatten_bytes(table[name].combine_chunks())[0].view(dtype)
            for name, dtype in self.columns.items()
        }
        return senders, slots.view(np.uint16), entries
