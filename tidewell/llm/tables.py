"""Read corpus tables from a data directory and locate tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tidewell.sources.tables import table_endpoint

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TABLES = {
    "documents": {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
    "labels": {"doc_id": "BIGINT", "quality": "INT", "toxic": "INT"},
    "benchmark": {"item_id": "BIGINT", "text": "STRING"},
    "pages": {"page_id": "BIGINT", "url": "STRING", "html": "STRING"},
    "embeddings": {"vec_id": "BIGINT", "embedding": "ARRAY<DOUBLE>"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return table_endpoint(data_dir, name).read(spark, TABLES[name])


def is_held_out() -> Column:
    """Check whether `doc_id` is in the one-third split whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)
