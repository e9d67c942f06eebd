"""Benchmark decontamination: detect training documents that leak benchmark items.

Spark computes BM25 weights for the items' terms. Each document passage then queries that index and
retrieves all items that reach a minimum fraction of their self-match score. Retrieval ignores word
order, so each candidate is verified by its n-gram overlap with the question and answer. The index
is broadcast, so the documents are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    isnotnull,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tidewell.llm.arrays import (
    to_list_array,
    mix,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from tidewell.llm.corpus import (
    select_id_and_text,
    map_text_batches,
    text_or_empty,
    exclude_ids,
)
from tidewell.llm.wand import BlockMaxIndex
from tidewell.llm.words import Words
from tidewell.operators.frames import empty, union_all
from tidewell.storage.scratch import materialize, materialize_with_metrics

# Maximum item words per broadcast index. Larger benchmarks need additional passes over the corpus.
INDEX_WORDS = 1_000_000

# Items are indexed in parts of at most this many words. Passages are sliding windows with this
# stride and twice this length, so a part always fits within one passage.
PART_WORDS = 64

# N-gram length for verification. An item word is matched if a shared n-gram covers it.
RUN_WORDS = 4

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

# Fixed-point value of a part's self-match score. Integer impacts make sums order-independent.
_SCORE_SCALE = 2**20

_LEAKS_SCHEMA = """doc_id BIGINT, item_id BIGINT, score DOUBLE, question_overlap DOUBLE,
    answer_overlap DOUBLE, passage STRUCT<start BIGINT, end BIGINT>"""


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Attributes:
        min_score: Fraction of a part's BM25 self-match score a passage must reach to retrieve it.
        min_overlap: Fraction of the question, or of the question and answer combined, that the
            candidate passages must match. For long items, `PART_WORDS` words always suffice.
        min_words: Minimum matched words to count as evidence. Shorter items never match.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    min_words: int = 8

    def are_met(self, n_matched: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return whether matching `n_matched` of `n_words` words counts as a leak."""
        return (n_matched >= self.min_words) & (
            n_matched >= np.minimum(self.min_overlap * n_words, PART_WORDS)
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return one row per (document, leaked benchmark item) pair.

    `items` has `item_id`, `question` and `answer`. Words are case-insensitive alphanumeric tokens.
    The result has `doc_id`, `item_id`, the best normalized BM25 `score`, the word offsets of the
    best-scoring `passage`, and the matched fractions `question_overlap` and `answer_overlap`.

    Texts and items are never truncated. A null text, question or answer is treated as empty, and an
    empty question or answer has null overlap. Null IDs are passed through. Items are deduplicated,
    but documents are not. Other columns are ignored, and empty input returns no rows.
    """
    if criteria.min_score <= 0:
        raise ValueError("The least score must be positive.")
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    weighted_items, (n_words,) = materialize_with_metrics(
        compute_bm25_weights(items, criteria.min_words),
        n_words=zeroifnull(F.sum(size("runs"))),
    )
    n_shards = n_words // index_words + 1
    leak_dfs = [empty(spark, _LEAKS_SCHEMA)]
    for shard_id in range(n_shards):
        shard = weighted_items.filter(pmod("key", lit(n_shards)) == shard_id).toArrow()
        if len(shard):
            leaks = map_text_batches(
                texts, _BenchmarkIndex(shard, criteria).search, _LEAKS_SCHEMA
            )
            leak_dfs.append(materialize(leaks))
    return union_all(leak_dfs)


def flag_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items` leaked and top-scoring leak."""
    columns = ["score", "question_overlap", "answer_overlap", "item_id"]
    leak_summary = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(struct(*columns)).alias("best"),
    )
    return (
        documents.select(col("doc_id").alias("id"))
        .join(leak_summary, col("id").eqNullSafe(col("doc_id")), "left")
        .select(
            col("id").alias("doc_id"),
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Remove documents that leak an item, preserving all columns and any rows with a null ID."""
    return exclude_ids(documents, find_leaks(documents, items))


def items_from_passages(passages: DataFrame) -> DataFrame:
    """Build completion items from `item_id` and `text`, using the last sentence as the answer."""
    text = text_or_empty()
    question = regexp_extract(text, r"(?s)\A.*[.?!]\s+(?=\S)", 0)
    answer = substr(text, length(question) + 1)
    return passages.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def compute_bm25_weights(items: DataFrame, min_words: int) -> DataFrame:
    """Return each distinct item with its `postings`: BM25 term weights, normalized per part."""
    question = text_or_empty("question")
    text = concat_ws(" ", question, text_or_empty("answer"))
    items = (
        items.select(
            col("item_id").cast("long"), question.alias("question"), text.alias("text")
        )
        .distinct()
        .withColumn("key", xxhash64("item_id", "question", "text"))
    )
    schema = "key BIGINT, item_id BIGINT, n_question INT, terms ARRAY<BIGINT>, runs ARRAY<BIGINT>"
    items = map_text_batches(items, _tokenize, schema).filter(
        size("terms") >= max(min_words, 1)
    )
    items, (n_parts, n_words) = materialize_with_metrics(
        items.withColumn("parts", _split_into_parts(min_words)),
        n_parts=zeroifnull(F.sum(size("parts"))),
        n_words=zeroifnull(F.sum(size("terms"))),
    )
    parts = items.select("key", posexplode("parts").alias("part", "terms"))
    terms = parts.withColumn("size", size("terms")).withColumn("term", explode("terms"))
    term_freqs = terms.groupBy("key", "part", "size", "term").agg(
        count("*").alias("tf")
    )
    doc_freqs = materialize(term_freqs.groupBy("term").agg(count("*").alias("df")))

    tf, df = col("tf"), col("df")
    length_ratio = col("size") * (n_parts / max(n_words, 1))
    weight = (
        log1p((n_parts - df + 0.5) / (df + 0.5))
        * tf
        / (tf + _K1 * (1 - _B + _B * length_ratio))
    )
    self_score = F.sum(weight).over(Window.partitionBy("key", "part"))
    impact = ceil(weight / self_score * _SCORE_SCALE).alias("impact")
    posting = struct("part", "term", "df", impact)
    postings = (
        term_freqs.join(doc_freqs, "term")
        .repartition("key")
        .withColumn("posting", posting)
    )
    item_postings = postings.groupBy("key").agg(
        sort_array(collect_list("posting")).alias("postings")
    )
    return items.select("key", "item_id", "n_question", "runs").join(
        item_postings, "key"
    )


def _tokenize(items: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.alphanumeric(items["text"])
    return pa.record_batch(
        {
            "key": items["key"],
            "item_id": items["item_id"],
            "n_question": Words.alphanumeric(items["question"]).counts.astype(np.int32),
            "terms": to_list_array(words.hashes().view(np.int64), words.offsets),
            "runs": to_list_array(
                words.window_hashes(RUN_WORDS).view(np.int64), words.offsets
            ),
        }
    )


def _split_into_parts(min_words: int) -> Column:
    """Split `terms` evenly into parts, separating the question if its answer would dilute it."""
    terms = col("terms")
    n_question = col("n_question")
    should_separate = (n_question >= min_words) & (size(terms) > 1.5 * n_question)
    separate_fields = array(
        F.slice(terms, 1, n_question), F.slice(terms, n_question + 1, size(terms))
    )

    def split_field(field: Column) -> Column:
        part_size = ceil(size(field) / ceil(size(field) / PART_WORDS)).cast("int")
        starts = sequence(lit(1), size(field), part_size)
        return transform(starts, lambda start: F.slice(field, start, part_size))

    return flatten(
        transform(
            when(should_separate, separate_fields).otherwise(array(terms)), split_field
        )
    )


class _BenchmarkIndex:
    """Search index over one size-bounded shard of BM25-weighted benchmark items."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        ngrams = items["runs"].combine_chunks()
        postings = items["postings"].combine_chunks()
        self.criteria = criteria
        self.ids = items["item_id"].combine_chunks()
        self.n_question = np.array(items["n_question"])
        self.runs = ngrams.flatten().to_numpy().view(np.uint64)
        self.offsets = sizes_to_offsets(ngrams.value_lengths().to_numpy())

        part, term, df, impact = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        item = postings.value_parent_indices().to_numpy()
        part_offsets = run_offsets(item, part)
        # Sort parts by highest document frequency, then term count, to keep block maxima low.
        order = np.lexsort(
            (np.diff(part_offsets), np.maximum.reduceat(df, part_offsets[:-1]))
        )
        self.item_of = item[part_offsets[order]]
        entries = np.repeat(np.argsort(order), np.diff(part_offsets))
        self.index = BlockMaxIndex(term.view(np.uint64), entries, impact)

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Query the index with each passage in the batch and verify hits by n-gram overlap."""
        words = Words.alphanumeric(batch["text"])
        n_passages = np.maximum((words.counts - 1) // PART_WORDS, 1)
        doc_indices = parent_indices(n_passages)
        positions = concat_ranges(0, n_passages) * PART_WORDS
        starts = words.offsets[doc_indices] + positions
        sizes = np.minimum(2 * PART_WORDS, words.counts[doc_indices] - positions)
        term_codes = self.index.codes(words.hashes())[concat_ranges(starts, sizes)]
        threshold = round(self.criteria.min_score * _SCORE_SCALE)
        passages, entries, scores = self.index.retrieve(
            parent_indices(sizes), term_codes, threshold
        ).T

        order = np.lexsort(
            (passages, -scores, self.item_of[entries], doc_indices[passages])
        )
        passages = passages[order]
        items = self.item_of[entries[order]]
        scores = scores[order]
        pair_offsets = run_offsets(doc_indices[passages], items)
        pair_indices = np.repeat(parent_indices(np.diff(pair_offsets)), sizes[passages])
        ngrams = words.window_hashes(RUN_WORDS)[
            concat_ranges(starts[passages], sizes[passages])
        ]
        best_passages = passages[pair_offsets[:-1]]
        items = items[pair_offsets[:-1]]
        scores = scores[pair_offsets[:-1]]

        question_matches, item_matches = self._count_held(items, pair_indices, ngrams)
        n_question = self.n_question[items]
        n_words = np.diff(self.offsets)[items]
        candidates = {
            "doc_id": batch["doc_id"].take(doc_indices[best_passages]),
            "item_id": self.ids.take(items),
            "score": np.minimum(scores / _SCORE_SCALE, 1),
            "question_overlap": _safe_ratio(question_matches, n_question),
            "answer_overlap": _safe_ratio(
                item_matches - question_matches, n_words - n_question
            ),
            "passage": to_struct_array(
                start=positions[best_passages],
                end=positions[best_passages] + sizes[best_passages],
            ),
        }
        meets_criteria = self.criteria.are_met
        is_leak = meets_criteria(question_matches, n_question) | meets_criteria(
            item_matches, n_words
        )
        return pa.record_batch(candidates).filter(is_leak)

    def _count_held(
        self, items: np.ndarray, pair_indices: np.ndarray, ngrams: np.ndarray
    ) -> tuple:
        """Count question and total item words covered by shared n-grams, per document-item pair."""
        sizes = np.diff(self.offsets)[items]
        offsets = sizes_to_offsets(sizes)
        item_ngrams = self.runs[concat_ranges(self.offsets[items], sizes)]
        item_ngrams += mix(parent_indices(sizes).view(np.uint64))
        is_shared = np.array(
            pc.is_in(item_ngrams, pa.array(ngrams + mix(pair_indices.view(np.uint64))))
        )
        is_shared &= np.arange(offsets[-1]) + RUN_WORDS <= np.repeat(offsets[1:], sizes)
        is_matched = is_shared.copy()
        for shift in range(1, RUN_WORDS):
            is_matched[shift:] |= is_shared[:-shift]
        prefix_sums = sizes_to_offsets(is_matched)
        return prefix_sums[offsets[:-1] + self.n_question[items]] - prefix_sums[
            offsets[:-1]
        ], np.diff(prefix_sums[offsets])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)
