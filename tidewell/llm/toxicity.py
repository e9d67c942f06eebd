"""Toxic passage detection using maximal-scoring segments of learned token log-odds.

Each word is scored by its log-odds of appearing in toxic text, under a Dirichlet prior.
Discriminative words score well above zero and all others slightly below, so one linear scan finds
every passage where they cluster, regardless of text length. In clean text, passage scores have an
exponential tail (Karlin and Altschul, 1990). Fitting it gives each passage an E-value: the expected
number of passages scoring at least as high in a clean text of the same length. The document score
is derived from the total surprisal of the significant passages.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    median,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidewell.llm.arrays import distinct, sizes_to_offsets
from tidewell.llm.corpus import select_id_and_text, map_text_batches, text_or_empty
from tidewell.llm.words import Words
from tidewell.storage.scratch import materialize, materialize_with_metrics, release

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 200_000

# Words are hashed in full and by byte prefix, so that inflected forms can share a stem.
_PREFIX_LENGTHS = (None, 6, 4)

# Dirichlet pseudo-count per token, split in proportion to the class sizes.
_PRIOR = 2.0

# Minimum log-odds and log-likelihood ratio (against a neutral token) for a discriminative token.
_MIN_LOG_ODDS, _MIN_EVIDENCE = 2.0, 8.0

# A passage is significant if its E-value is at most 0.1.
_MIN_SURPRISAL = math.log(10)

# Fixed-point units per nat. Scores are summed as integers so results do not depend on batching.
_FIXED_POINT_SCALE = 10_000

_SHINGLES_PER_TEXT = 9
_SCORE_SCHEMA = """STRUCT<score DOUBLE,
    passages ARRAY<STRUCT<start BIGINT, end BIGINT, log_odds DOUBLE, expected DOUBLE>>>"""


@dataclass(frozen=True)
class Lexicon:
    """Discriminative `tokens` and their `log_odds`, with a final out-of-vocabulary entry."""

    tokens: pd.Index
    log_odds: np.ndarray

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments as (start word, exclusive end word, score)."""
        table = (self.log_odds * _FIXED_POINT_SCALE).round().astype(np.int64)
        scores = np.maximum.reduce(
            [
                table[self.tokens.get_indexer(hashes)]
                for hashes in _hash_word_forms(words)
            ]
        )
        positive_idx = np.flatnonzero(scores > 0)
        cumsum = sizes_to_offsets(scores)
        steps = np.column_stack(
            [positive_idx, cumsum[positive_idx], cumsum[positive_idx + 1]]
        ).tolist()
        for first, last in pairwise(np.searchsorted(positive_idx, words.offsets)):
            segments = find_maximal_segments(steps[first:last])
            yield [
                (start, end, score / _FIXED_POINT_SCALE)
                for start, end, score in segments
            ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    Attributes:
        decay, log_rate: A clean text of n words is expected to contain
            n * exp(log_rate - decay * s) passages that score at least s.
        intercept, slope: Logistic coefficients mapping log(1 + total surprisal) to a probability.
    """

    lexicon: Lexicon
    decay: float
    log_rate: float
    intercept: float = 0.0
    slope: float = 0.0

    def surprises(self, scores: Sequence[float], n_words: int) -> list[float]:
        """Return the surprisal (negative log E-value) of each passage in a text."""
        return [
            self.decay * score - self.log_rate - math.log(n_words) for score in scores
        ]

    def assess(self, texts: pa.Array) -> Iterator[dict]:
        """Yield the toxicity score and significant passages of each text."""
        words = Words.alphanumeric(texts)
        continuation_idx = np.flatnonzero(words.data & 0xC0 == 0x80)
        per_text = zip(
            self.lexicon.segments(words), words.counts, words.text_offsets, strict=False
        )
        for segments, n_words, text_offset in per_text:
            surprisals = self.surprises([score for *_, score in segments], n_words)
            passages = []
            for (first, last, score), surprisal in zip(
                segments, surprisals, strict=True
            ):
                if surprisal >= _MIN_SURPRISAL:
                    offsets = np.array(
                        [text_offset, words.starts[first], words.ends[last - 1]]
                    )
                    base, start, end = (
                        offsets - np.searchsorted(continuation_idx, offsets)
                    ).tolist()
                    passages.append(
                        (start - base, end - base, score, math.exp(-surprisal))
                    )
            logit = self.intercept + self.slope * _log_total_surprisal(surprisals)
            yield {"score": 1 / (1 + math.exp(-logit)), "passages": passages}


def train(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on at most `max_rows` labelled documents, sampled by a hash of the id.

    `labels` has `doc_id` and `toxic`. `max_rows` also bounds the data broadcast or collected to the
    driver: the sampled labels, their segment scores, and the tokens shared by several toxic texts.

    Null ids and labels other than 0 and 1 are ignored; conflicting labels for an id resolve to 1.
    Duplicate and near-duplicate texts share the weight of one example. If either class has no
    examples, no text is classified as toxic.
    """
    valid_labels = labels.where(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = materialize(
        select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    )
    examples = texts.join(
        broadcast(materialize(_compute_sample_weights(texts))), "doc_id"
    )
    lexicon, leave_one_out_lexicons = _learn_lexicons(examples)

    def score_leave_one_out(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.sort_by("toxic")
        word_counts, scores = [], []
        for label, class_lexicon in enumerate(leave_one_out_lexicons):
            words = Words.alphanumeric(
                rows["text"].filter(np.asarray(rows["toxic"]) == label)
            )
            word_counts.append(words.counts)
            scores += (
                [score for *_, score in segments]
                for segments in class_lexicon.segments(words)
            )
        rows = rows.select(["toxic", "weight"]).append_column(
            "n_words", np.concatenate(word_counts)
        )
        return rows.append_column("scores", pa.array(scores, pa.list_(pa.float64())))

    schema = "toxic INT, weight DOUBLE, n_words BIGINT, scores ARRAY<DOUBLE>"
    scored = map_text_batches(examples, score_leave_one_out, schema).toArrow()
    release(texts)
    return _calibrate(lexicon, scored)


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document, returning `doc_id`, `score`, `predicted` and `passages`.

    `score` ranges from 0 to 1, and `predicted` is 1 when it is at least `threshold`. Each
    significant passage has `start` and `end` in code points, `log_odds` and an E-value, `expected`.
    Scores depend only on the text, which is never truncated, so identical texts score the same.
    Texts with no discriminative words, including null and empty ones, get the minimum score, which
    is at most 0.5. Null and duplicate ids are passed through, other columns are ignored, and an
    empty input produces an empty result.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SCORE_SCHEMA))

    def score_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        results = pa.array(list(model.assess(rows["text"])), arrow_type)
        return pa.record_batch({"doc_id": rows["doc_id"], "judged": results})

    scored = map_text_batches(
        select_id_and_text(documents),
        score_batch,
        f"doc_id BIGINT, judged {_SCORE_SCHEMA}",
    )
    predicted = (col("judged.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "judged.score", predicted, "judged.passages")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents whose own text scores below `threshold`, preserving all columns."""

    def filter_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        is_clean = [
            result["score"] < threshold for result in model.assess(rows["text"])
        ]
        return rows.select(["row"]).filter(is_clean)

    packed = documents.select(struct("*").alias("row"), text_or_empty().alias("text"))
    return map_text_batches(packed, filter_batch, packed.select("row").schema).select(
        "row.*"
    )


def find_maximal_segments(steps: Sequence[Sequence[int]]) -> list[tuple[int, int, int]]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    `steps` holds the position of each positive score and the cumulative sum before and after it.
    Segments are returned as (start, end, score).
    """
    stack = []
    for position, low, high in steps:
        start, prev_idx = position, len(stack) - 1
        while True:
            # Each segment links to the nearest earlier one that starts at a lower cumulative sum.
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            start, _, low, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, position + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _log_total_surprisal(surprisals: Sequence[float]) -> float:
    """Return a text's log-scaled total surprisal, using its top passage if none is significant."""
    included = [s for s in surprisals if s >= _MIN_SURPRISAL] or sorted(surprisals)[-1:]
    return math.log1p(sum(max(s, 0) + math.log1p(math.exp(-abs(s))) for s in included))


def _hash_word_forms(words: Words) -> list[np.ndarray]:
    """Hash each word in full and by prefix, adding the prefix length to keep the forms distinct."""
    return [words.hashes(length) + np.uint64(length or 0) for length in _PREFIX_LENGTHS]


def _compute_sample_weights(examples: DataFrame) -> DataFrame:
    """Compute each text's `weight` as 1 / the median document frequency of its sampled shingles."""

    def sample_shingles(rows: pa.RecordBatch) -> pa.RecordBatch:
        shingles = Words.alphanumeric(rows["text"]).shingles(5)
        min_hashes = [
            distinct(hashes)[:_SHINGLES_PER_TEXT].view(np.int64) for hashes in shingles
        ]
        ids = np.repeat(rows["doc_id"].to_numpy(), list(map(len, min_hashes)))
        return pa.record_batch({"doc_id": ids, "shingle": np.concatenate(min_hashes)})

    shingles = materialize(
        map_text_batches(examples, sample_shingles, "doc_id BIGINT, shingle BIGINT")
    )
    shingle_counts = shingles.join(shingles.groupBy("shingle").count(), "shingle")
    # Round up to a multiple of 2**-20 so that sums are exact regardless of order.
    weight = ceil(2**20 / median("count")) / 2**20
    return shingle_counts.groupBy("doc_id").agg(weight.alias("weight"))


def _count_tokens(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each token's weighted document frequency in clean and toxic texts."""
    words = Words.alphanumeric(rows["text"])
    weights = rows["weight"].to_numpy()
    is_toxic = rows["toxic"].to_numpy()
    counts = []
    for prefix_length, hashes in zip(
        _PREFIX_LENGTHS, _hash_word_forms(words), strict=True
    ):
        codes, tokens = pd.factorize(hashes)
        codes, text_idx = np.divmod(
            distinct(codes * len(rows) + words.owners), len(rows)
        )
        freqs = {
            name: np.bincount(codes, (weights * (is_toxic == label))[text_idx]).astype(
                float
            )
            for label, name in enumerate(["clean", "toxic"])
        }
        is_word = np.full(len(tokens), prefix_length is None)
        counts.append(
            pa.record_batch(
                {"token": tokens.view(np.int64), "is_word": is_word, **freqs}
            )
        )
    return pa.concat_batches(counts)


def _learn_lexicons(examples: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Learn the full lexicon and its leave-one-out variants for clean and toxic examples."""
    schema = "token BIGINT, is_word BOOLEAN, clean DOUBLE, toxic DOUBLE"
    metrics = {
        name: F.sum(when(col("is_word"), col(name))) for name in ("clean", "toxic")
    }
    counts, totals = materialize_with_metrics(
        map_text_batches(examples, _count_tokens, schema)
        .groupBy("token", "is_word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        **metrics,
    )
    n_clean, n_toxic = ((total or 0) + 1 for total in totals)
    base_rate = n_toxic / (n_clean + n_toxic)

    def log_odds(clean: Column, toxic: Column) -> Column:
        def llr_term(count: Column, rate: float) -> Column:
            return when(
                count > 0, count * log(count / (clean + toxic) / rate)
            ).otherwise(0)

        score = log(toxic / base_rate + _PRIOR) - log(clean / (1 - base_rate) + _PRIOR)
        is_significant = (
            llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate) >= _MIN_EVIDENCE
        )
        return when(is_significant & (score >= _MIN_LOG_ODDS) & lit(all(totals)), score)

    clean, toxic = col("clean"), col("toxic")
    variants = {
        "all": log_odds(clean, toxic),
        "without_clean": log_odds(greatest(clean - 1, lit(0)), toxic),
        "without_toxic": log_odds(clean, greatest(toxic - 1, lit(0))),
    }
    vocab = counts.withColumns(variants).where(isnotnull(coalesce(*variants)))
    vocab = vocab.toArrow().to_pandas()
    words = vocab[vocab["is_word"] & vocab["all"].notna()]
    oov_score = np.log(
        (1 - words["toxic"].sum() / n_toxic) / (1 - words["clean"].sum() / n_clean)
    )
    oov_score = min(oov_score, -0.01)
    tokens = pd.Index(vocab["token"].to_numpy().view(np.uint64))
    tables = (np.append(vocab[name].fillna(oov_score), oov_score) for name in variants)
    lexicon, *leave_one_out_lexicons = (Lexicon(tokens, table) for table in tables)
    return lexicon, leave_one_out_lexicons


def _calibrate(lexicon: Lexicon, scored: pa.Table) -> ToxicityModel:
    """Fit the exponential tail of the clean examples' scores, then the logistic calibration."""
    examples = sorted(zip(*scored.to_pydict().values(), strict=True))
    # A pseudo-count of one passage per 1,000 words keeps the fit defined if clean texts have none.
    n_passages, excess, n_clean = 1.0, 1.0, 1000.0
    for is_toxic, weight, n_words, scores in examples:
        if not is_toxic:
            n_passages += weight * len(scores)
            excess += weight * sum(score - _MIN_LOG_ODDS for score in scores)
            n_clean += weight * n_words
    decay = n_passages / excess
    model = ToxicityModel(
        lexicon, decay, math.log(n_passages / n_clean) + decay * _MIN_LOG_ODDS
    )

    points = [
        (_log_total_surprisal(model.surprises(scores, n_words)), is_toxic, weight)
        for is_toxic, weight, n_words, scores in examples
    ]
    intercept, slope = _fit_logistic(*np.array(points).reshape(-1, 3).T)
    return replace(model, intercept=min(intercept, 0.0), slope=max(slope, 0.0))


def _fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> list[float]:
    """Fit intercept and slope by Newton's method, with a weak L2 penalty for separable classes."""
    features = np.column_stack([np.ones(len(x)), x])
    coefs = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (weights * (y - probs)) - ridge * coefs
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(2), gradient)
        coefs += step / max(1, np.abs(step).max())
    return coefs.tolist()
