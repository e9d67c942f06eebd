"""Build training samples from raw documents: filter, deduplicate, decontaminate, redact, encode.

Each stage consumes the full output of the previous stage, and all but the last preserve its
columns, including extra ones. Null or empty text passes the filters and yields one sample with no
token IDs. Text is never truncated, duplicate rows are removed, and empty input yields no samples.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidewell.llm import decontamination, near_duplicates, pieces, secrets, toxicity
from tidewell.llm.tables import PIECE_MODEL, is_held_out, read_table, get_tokenizer_path
from tidewell.storage.scratch import materialize_result, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop the documents it predicts as toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    items = decontamination.items_from_passages(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document and recompute `n_chars`."""
    redacted = secrets.redact(docs, secrets.find_secrets(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, one per output row."""
    return pieces.sample_segmentations(
        docs, pieces.PieceModel(get_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Once the output is written, the stage's scratch files and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        release(previous)
    return docs
