"""Map-side operations that Spark lacks, applied to each partition in bounded chunks."""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewell.operators import kernels

# Approximate limit on the data a task buffers in Python at once.
CHUNK_BYTES = 32 * 2**20


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `kernel` to each chunk of rows, without a shuffle."""
    return df.mapInArrow(partial(kernels.in_chunks, kernel, CHUNK_BYTES), schema)


def deduplicate_within_chunks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each chunk.

    Streaming `dropDuplicates` has no map-side aggregation, so it shuffles every duplicate of a hot
    key to a single task. Run this stateless step before it.
    """
    return map_chunks(df, partial(kernels.first_of_each, list(keys)), df.schema)
