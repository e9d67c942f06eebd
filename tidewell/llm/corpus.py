"""Document DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.types import StructType

from tidewell.functions.columns import ColumnOrName, as_column
from tidewell.llm.arrays import slice_by_size
from tidewell.session import configure_session
from tidewell.storage.scratch import materialize_with_count

# Process text in slices of this size so that a task's arrays fit in the CPU cache.
SLICE_BYTES = 2**20

# Cap Arrow batches: both the JVM and Python buffer them off-heap and retain that memory afterwards.
DEFAULT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)
}

# Maximum number of IDs, each with a few numeric columns, to broadcast. Above it, use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other columns cannot be shuffled or collide."""
    configure_session(documents.sparkSession, DEFAULT_SPARK_CONF)
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to Arrow batches sliced to about `slice_bytes` of `text` each."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], slice_bytes):
                yield batch_fn(batch[row_slice])
            pa.default_memory_pool().release_unused()

    configure_session(df.sparkSession, DEFAULT_SPARK_CONF)
    return df.mapInArrow(process_batches, schema)


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `slice_bytes` each, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def compute_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of `shard_bytes` needed for `text`, at least one per core."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    return max(
        total_bytes // shard_bytes + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove documents whose `doc_id` appears in `excluded`, preserving all columns.

    The IDs are counted first so that a small set can be broadcast to avoid shuffling the text.
    """
    ids, n_ids = materialize_with_count(excluded.select("doc_id"))
    ids = broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")
