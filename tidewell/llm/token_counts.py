"""Incrementally maintain token totals by source, language and tokenizer version.

A ledger stores each document's latest counts. A batch tokenizes only its own documents, adding
their new counts to the totals and subtracting their previous ledger entries. The ledger, totals
and batch id are published in a single commit, so applying a batch is atomic and idempotent.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length
from pyspark.sql.types import StructType

from tidewell.llm.corpus import DEFAULT_SPARK_CONF, text_or_empty
from tidewell.llm.tokenizer import TokenizerFile
from tidewell.operators.frames import from_rows
from tidewell.operators.versions import newest
from tidewell.session import configure_session
from tidewell.storage.store import Store

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURES = ["n_documents", "n_tokens", "n_bytes"]

_LEDGER = "ledger"
_TOTALS = "totals"
_BATCHES = "batches"
_COUNTS_SCHEMA = """source STRING, lang STRING, tokenizer STRING,
    n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT"""
_ENTRY_SCHEMA = f"doc_id BIGINT, {_COUNTS_SCHEMA}"
_BATCH_SCHEMA = "batch_id STRING, tokenizer STRING"
_KEY_COLUMNS = ["doc_id", "tokenizer"]


def apply_batch(
    path: str,
    batch_id: str,
    tokenizer: TokenizerFile,
    upserts: DataFrame,
    deletes: DataFrame | None = None,
) -> bool:
    """Apply a batch to the totals under `path` and return whether the batch was new.

    `upserts` contains new or updated documents with `doc_id`, `text`, `source` and `lang`;
    `deletes` contains the `doc_id` of deleted documents. Replaying a `batch_id` for the same
    tokenizer is a no-op, regardless of its age. Totals are tracked per tokenizer version.

    Texts are counted in full, and null texts are treated as empty. A null source or language forms
    its own group. Rows with a null id are ignored because they could never be updated. Other
    columns and deletes of unknown ids are also ignored. Each batch is deduplicated by id: deletes
    take precedence, then the highest token count, then the greatest byte count, source and
    language. An empty batch is recorded but leaves the totals unchanged.
    """
    store = _open(upserts.sparkSession, path)
    version = tokenizer.version
    is_current_batch = (col("batch_id") == batch_id) & (col("tokenizer") == version)
    if not store[_BATCHES].read().filter(is_current_batch).isEmpty():
        return False

    entries = count_tokens(upserts.filter(isnotnull("doc_id")), tokenizer)
    if deletes is not None:
        zeros = {name: lit(0).cast("long") for name in MEASURES}
        deleted_ids = deletes.select(col("doc_id").cast("long")).filter(
            isnotnull("doc_id")
        )
        tombstones = deleted_ids.withColumns({"tokenizer": lit(version), **zeros})
        entries = entries.unionByName(tombstones, allowMissingColumns=True)
    changes = entries.withColumn("is_delete", col("n_documents") == 0)
    deduped = newest(
        changes, _KEY_COLUMNS, ["is_delete", "n_tokens", "n_bytes", "source", "lang"]
    )

    ledger = store[_LEDGER].read()
    added = store.append(_LEDGER, deduped.drop("is_delete"))
    replaced = ledger.join(added.select(_KEY_COLUMNS), _KEY_COLUMNS, "left_semi")
    deltas = added.unionByName(
        replaced.withColumns({name: -col(name) for name in MEASURES})
    )
    totals = store[_TOTALS].read().unionByName(deltas.drop("doc_id"))
    totals = totals.groupBy(GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    store.overwrite(_TOTALS, totals.filter(col("n_documents") > 0))
    store.append(_BATCHES, from_rows(store.spark, [(batch_id, version)], _BATCH_SCHEMA))
    store.publish()
    return True


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the published `MEASURES` by `GROUP_COLUMNS`, for groups with at least one document."""
    return _open(spark, path)[_TOTALS].read()


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return `doc_id`, `GROUP_COLUMNS` and `MEASURES` for each row without shuffling any text."""
    columns = StructType.fromDDL(_ENTRY_SCHEMA).names

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in tokenizer.encode(batches):
            yield batch.append_column(
                "n_tokens", ids.value_lengths().cast(pa.int64())
            ).select(columns)

    configure_session(documents.sparkSession, DEFAULT_SPARK_CONF)
    return documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer"),
        lit(1).cast("long").alias("n_documents"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().alias("text"),
    ).mapInArrow(add_token_counts, _ENTRY_SCHEMA)


def _open(spark: SparkSession, path: str) -> Store:
    store = Store(spark, path)
    store.declare(_LEDGER, StructType.fromDDL(_ENTRY_SCHEMA), _KEY_COLUMNS)
    store.declare(_TOTALS, StructType.fromDDL(_COUNTS_SCHEMA))
    store.declare(_BATCHES, StructType.fromDDL(_BATCH_SCHEMA))
    return store
