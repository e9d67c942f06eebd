"""Synthetic text and DataFrame helpers for the corpus tests."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewell.operators.frames import from_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block bucket component count end key kind page place rank row row_key score seed shard
    size spans start to token toxic value weight""".split()


def generate_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate a deterministic list of synthetic words."""
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with `CONFLICTING_COLUMNS` added as extra columns."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return from_rows(spark, rows, schema).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, joining word lists with spaces."""
    texts = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return make_df(spark, texts, "doc_id BIGINT, text STRING")
