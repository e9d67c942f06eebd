"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
    when,
)

from tidewell.llm import (
    decontamination,
    near_duplicates,
    pieces,
    secrets,
    substrings,
    token_counts,
    token_files,
    top_k,
    toxicity,
    urls,
)
from tidewell.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    is_held_out,
    read_table,
    get_tokenizer_path,
)
from tidewell.llm.tokenizer import TokenizerFile
from tidewell.storage.scratch import new_scratch_path

SITE_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and return word counts and a cleaned-text hash."""
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = trim(regexp_replace("text", r"\x20\s+|[\x09-\x0D]\s*", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by the longest matching site rule, falling back to blocklist patterns."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.classify_urls(pages, urls.build_rule_table(spark, SITE_RULES))
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's credentials, counting live secrets and widely copied examples."""
    documents = read_table(spark, data_dir, "documents")
    kind_names = lit([pattern.name for pattern in secrets.SECRET_PATTERNS])
    label = concat_ws(":", "kind", "start", "end").alias("label")
    span = struct("start", array_position(kind_names, col("kind")), label)

    def concat_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    kind_filters = {f"n_{kind}": col("kind") == kind for kind in secrets.BASE_KINDS}
    verdict_filters = {
        f"n_{name}": col("verdict") == name for name in (secrets.LIVE, secrets.EXAMPLE)
    }
    findings_by_doc = secrets.find_secrets(documents).groupBy("doc_id")
    summaries = findings_by_doc.agg(
        concat_spans(col("kind").isin(secrets.BASE_KINDS)).alias("base"),
        concat_spans(col("is_reported")).alias("spans"),
        *(
            count_if(condition).alias(name)
            for name, condition in (kind_filters | verdict_filters).items()
        ),
    )
    report = documents.select("doc_id").join(summaries, "doc_id", "left")
    report = report.fillna("").fillna(0, [*kind_filters, *verdict_filters])
    base_digest = sha2("base", 256).alias("base_sha256")
    return report.select(
        "doc_id", *kind_filters, base_digest, "spans", *verdict_filters
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    return top_k.search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents that share at least 85% of their 5-word shingles."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, verified by decoding."""
    model = pieces.PieceModel(get_tokenizer_path(PIECE_MODEL, tokenizers))
    return pieces.sample_segmentations(read_table(spark, data_dir, "documents"), model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items and report their match scores."""
    documents = read_table(spark, data_dir, "documents")
    items = decontamination.items_from_passages(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_documents(
        documents, decontamination.find_leaks(documents, items)
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files and return each document's offset, length and CRC32."""
    path = output or new_scratch_path(spark, "tokens")
    tokenizer = TokenizerFile.read(get_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, path, end_id=0
    )
    stored_tokens = token_files.read_tokens(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Update token totals by source and language with the documents in `data_dir` as one batch."""
    path = output or new_scratch_path(spark, "token-totals")
    tokenizer = TokenizerFile.read(get_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    token_counts.apply_batch(
        path, data_dir, tokenizer, read_table(spark, data_dir, "documents")
    )
    return token_counts.read_totals(spark, path)
