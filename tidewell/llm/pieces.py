"""SentencePiece tokenization: sample distinct segmentations and decode piece IDs back to text."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tidewell.functions.columns import ColumnOrName, as_column
from tidewell.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from tidewell.llm.corpus import select_id_and_text, map_text_batches
from tidewell.llm.lattice import Lattice, Vocabulary

# SentencePiece's whitespace marker.
_SPACE = "▁"

# Serialized spec that marks a model's normalizer as identity (no character replacements).
_IDENTITY_NORMALIZER_SPEC = b"\x0a\x08identity\x12\x00"

# Keep slices small: a lattice uses about 100 times the memory of its input text.
_SLICE_BYTES = 2**19

_SAMPLES_SCHEMA = """doc_id BIGINT, rank INT, ids ARRAY<INT>, log_probability DOUBLE,
    log_inclusion DOUBLE, is_lossless BOOLEAN"""


class PieceModel:
    """A SentencePiece model, serialized with tasks so executors need no access to the file."""

    def __init__(self, path: str):
        model_proto = Path(path).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._only_adds_space = (
            _IDENTITY_NORMALIZER_SPEC in model_proto
            and processor.normalize(" a  ") == "▁▁a▁▁"
        )
        self._ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._is_plain = [
            not any(check(piece_id) for check in special_checks)
            for piece_id in self._ids
        ]
        self._spellings = pa.array(map(self._spelling, self._ids), pa.large_binary())
        self._added_space = b" " if processor.normalize("a").startswith(_SPACE) else b""

    def vocabulary(self, alpha: float) -> Vocabulary:
        """Build a vocabulary with each piece weighted by its probability to the power `alpha`.

        Unigram models store log-probabilities. BPE models store only integer merge ranks, so their
        pieces are assigned Zipf probabilities in merge order.
        """
        processor = self._library
        normal_ids = np.flatnonzero(self._is_plain).tolist()
        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if np.all(scores == scores.round()):
            scores = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(scores / scores.sum())
        log_weights = np.full(len(self._ids), scores.min() - 10)
        log_weights[normal_ids] = scores
        fallback = [
            piece_id for piece_id in self._ids if processor.is_byte(piece_id)
        ] or [processor.unk_id()]
        piece_to_id = {
            self._spelling(piece_id).decode(): piece_id for piece_id in normal_ids
        }
        return Vocabulary(piece_to_id, alpha * log_weights, fallback)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing whitespace markers with plain spaces."""
        if self._only_adds_space:
            prefixed = (
                text and " " + text.replace(_SPACE, " ") for text in texts.to_pylist()
            )
            return pa.array(prefixed, pa.string())
        normalized = (
            self._library.normalize(text).replace(_SPACE, " ")
            for text in texts.to_pylist()
        )
        return pa.array(normalized, pa.string())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list to text, or null if it is null or has a null or out-of-range ID."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        row_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        clipped_ids = flat_ids.clip(0, len(self._ids) - 1)
        is_valid = np.array(ids.is_valid())
        is_valid[
            np.searchsorted(
                row_offsets, np.flatnonzero(clipped_ids != flat_ids), "right"
            )
            - 1
        ] = False
        data, byte_offsets = flatten_bytes(self._spellings.take(clipped_ids))
        text_bytes = to_binary_array(data, byte_offsets[row_offsets]).to_pylist()
        texts = (
            (
                self._text(
                    text_bytes[row], flat_ids[row_offsets[row] : row_offsets[row + 1]]
                )
                if is_valid[row]
                else None
            )
            for row in range(len(ids))
        )
        return pa.array(texts, pa.string())

    def _text(self, text_bytes: bytes, ids: np.ndarray) -> str:
        """Decode a row, using the much slower library for a special first ID or invalid UTF-8."""
        try:
            if len(ids) and self._is_plain[ids[0]]:
                return text_bytes.removeprefix(self._added_space).decode()
        except UnicodeDecodeError:
            pass
        return self._library.decode(ids.tolist()) if len(ids) else ""

    def _spelling(self, piece_id: int) -> bytes:
        text = self._library.id_to_piece(piece_id)
        if self._library.is_byte(piece_id):
            return bytes([int(text.strip("<>"), 16)])
        if self._is_plain[piece_id]:
            return text.replace(_SPACE, " ").encode()
        return self._library.decode(piece_id).encode()


def sample_segmentations(
    documents: DataFrame,
    model: PieceModel,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `k` distinct segmentations of each full `text`, or all of them if fewer exist.

    A segmentation's weight is the product of its piece probabilities to the power `alpha`, so a
    lower `alpha` gives more diverse samples. Returns one row per sample: `doc_id`, `rank` (1-based
    sampling order), `ids`, `log_probability`, `log_inclusion` and `is_lossless`. Weighting samples
    by exp(log_probability - log_inclusion) gives unbiased estimates of sums over all segmentations.
    `is_lossless` is true if the IDs decode to exactly the original text, which the model's
    normalization or a U+2581 in the text can prevent.

    Sampling depends only on the text, its `doc_id` and `seed`, so results are deterministic across
    task retries, repartitioning and duplicate rows. A null ID is treated like any other key. A null
    or empty text produces one sample with no IDs. Other columns are ignored, and empty input
    produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vocabulary = model.vocabulary(alpha)

    def sample_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lattice = Lattice(vocabulary, model.normalize(batch["text"]))
        samples_by_doc = list(
            lattice.sample(batch["seed"].to_numpy().view(np.uint64), k)
        )
        counts = np.array([len(doc_samples) for doc_samples in samples_by_doc])
        samples = [sample for doc_samples in samples_by_doc for sample in doc_samples]
        sizes = [len(sample.ids) for sample in samples]
        ids = to_list_array(
            np.concatenate([sample.ids for sample in samples]), sizes_to_offsets(sizes)
        )
        source_rows = batch.take(parent_indices(counts))
        return pa.record_batch(
            {
                "doc_id": source_rows["doc_id"],
                "rank": concat_ranges(1, counts).astype(np.int32),
                "ids": ids,
                "log_probability": [sample.log_probability for sample in samples],
                "log_inclusion": [sample.log_inclusion for sample in samples],
                "is_lossless": pc.equal(
                    model.decode(ids), source_rows["text"].cast(pa.string())
                ),
            }
        )

    seeded_docs = select_id_and_text(documents).withColumn(
        "seed", xxhash64(lit(seed), "doc_id")
    )
    return map_text_batches(seeded_docs, sample_batch, _SAMPLES_SCHEMA, _SLICE_BYTES)


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an ID array to text, or null if it is null or has a null or out-of-range ID."""

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    return decode_batches(as_column(ids).cast("array<long>"))
