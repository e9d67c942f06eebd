"""Salted lookup joins for data with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

# Keys above roughly this fraction of rows are salted, so at most 1 / HOT_KEY_FRACTION keys qualify.
HOT_KEY_FRACTION = 0.005

# Salt buckets can hash to the same task, so each is sized at a fraction of one task's rows.
_SALTS_PER_TASK = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Column | None = None,
) -> DataFrame:
    """Inner or left join to a lookup with few rows per key, handling skew under any Spark config.

    Hot keys are detected in one bounded-memory pass, so `df` is read twice. A hot key's rows are
    salted by row hash into a number of buckets proportional to its frequency, and its lookup rows
    are replicated to each bucket. Replication scales with the task count, not the data size.

    An integer `spread` expression replaces the row hash. `spark_partition_id()` suits wide or
    identical rows: it preserves their input distribution and is stable across task retries.
    """
    key_hash = xxhash64(*keys)
    salt_counts = _compute_salt_counts(df.select(key_hash.alias("key")))
    if not salt_counts:
        return df.join(lookup, list(keys), how)
    map_literals = (
        lit(number).cast("long") for entry in salt_counts.items() for number in entry
    )
    salt_count_map = create_map(*map_literals)
    # Hashes depend on the data type, and both sides must agree on which keys are hot.
    mismatched_dtypes = set(df.select(*keys).dtypes) - set(lookup.dtypes)
    key_casts = {name: col(name).try_cast(dtype) for name, dtype in mismatched_dtypes}
    lookup_key_hash = xxhash64(*(key_casts.get(name, name) for name in keys))
    spread = F.hash(*df.columns) if spread is None else spread
    salted = df.withColumn("_salt", zeroifnull(pmod(spread, salt_count_map[key_hash])))
    max_salt = zeroifnull(salt_count_map[lookup_key_hash] - 1)
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _compute_salt_counts(key_hashes: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets for each hot `key`."""
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_hot_keys = round(1 / HOT_KEY_FRACTION)
    top_keys, total_rows = key_hashes.selectExpr(
        f"approx_top_k(key, {max_hot_keys})", "count(*)"
    ).first()
    return {
        key: math.ceil(count / total_rows * num_partitions * _SALTS_PER_TASK)
        for key, count in top_keys
        if count > max(1, total_rows * HOT_KEY_FRACTION)
    }
