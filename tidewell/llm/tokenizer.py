"""Encode batches of text using a Hugging Face `tokenizers` definition file."""

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidewell.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
)
from tidewell.llm.corpus import slice_texts

# Approximate size of a text chunk. A task encodes each distinct word once per chunk.
CHUNK_BYTES = 40 * 2**20

_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with each task so executors need no access to the file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a `tokenizers` JSON file."""
        return cls(Path(path).stem, Path(path).read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, which changes whenever the vocabulary changes."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices in order with the token ids of `text`, adding no special tokens."""
        # Spark gives a task one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode_chunk = None
        for chunk in _chunk_batches(batches):
            encode_chunk = encode_chunk or self._encoder()
            yield from zip(
                chunk, encode_chunk([batch["text"] for batch in chunk]), strict=True
            )

    def _encoder(self) -> Callable[[list[pa.Array]], Iterator[pa.ListArray]]:
        token_bytes = _get_token_byte_lengths(json.loads(self.definition))
        if token_bytes is None:
            return partial(map, partial(_encode_whole, self.load()))
        return partial(_encode_by_word, self.load(), token_bytes)


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, n_bytes = [], 0
    for batch in batches:
        chunk += [batch[row_slice] for row_slice in slice_texts(batch["text"])]
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level BPE.

    Plain byte-level BPE is lossless and encodes a word identically regardless of its position.
    """
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    pre_tokenizer = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unsupported = [
        definition["normalizer"],
        model.get("dropout"),
        model.get("end_of_word_suffix"),
    ]
    unsupported += [model.get("continuing_subword_prefix"), model.get("type") != "BPE"]
    unsupported += [
        token[option] for token in added_tokens for option in ("lstrip", "rstrip")
    ]
    if (
        any(unsupported)
        or not pre_tokenizer.items() <= (definition["pre_tokenizer"] or {}).items()
    ):
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_by_word(
    tokenizer: Tokenizer, token_bytes: np.ndarray, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    """Yield the same token ids as `_encode_whole`, encoding each distinct word only once."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    words, word_offsets = zip(
        *(_split_at_word_boundaries(texts, added_tokens) for texts in parts),
        strict=True,
    )
    dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
    distinct_words = (
        dict_chunks[-1].dictionary if dict_chunks else pa.array([], pa.string())
    )
    ids_by_word = _encode_words(tokenizer, token_bytes, distinct_words)
    word_indices = pa.chunked_array(
        [chunk.indices for chunk in dict_chunks], pa.int32()
    )
    start = 0
    for offsets in word_offsets:
        ids = ids_by_word.take(
            word_indices[start : start + offsets[-1]].combine_chunks()
        )
        start += offsets[-1]
        yield to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Return the token ids of each word.

    Word boundaries are derived from token byte lengths, so the library need not track offsets.
    """
    flat_ids = array("i")
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = [
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        ]
        encoded = tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        flat_ids.fromlist(encoded[0].ids)
    ids = np.array(flat_ids, np.int32)
    return to_list_array(
        ids,
        np.searchsorted(sizes_to_offsets(token_bytes[ids]), flatten_bytes(words)[1]),
    )


def _split_at_word_boundaries(
    texts: pa.Array, added_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts only where byte-level BPE also does, and return the pieces and per-text offsets.

    Splits occur between an ASCII letter and a following ASCII non-letter, before the first ASCII
    whitespace after a letter, digit or symbol, and between a single newline and a following letter.
    Texts that contain an added token are not split.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 32) - ord("a") < 26
    is_space = (data == 32) | (data - 9 < 5)
    is_visible = data - 33 < 94
    # Two-byte UTF-8 characters with a lead byte of 0xC3 or above are never whitespace.
    is_visible[1:] |= data[:-1] - 0xC3 < 0x1D
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 10) & is_letter[2:]
    matching_rows = (
        np.flatnonzero(pc.match_substring(texts, token)) for token in added_tokens
    )
    for row_index in chain.from_iterable(matching_rows):
        is_boundary[offsets[row_index] : offsets[row_index + 1]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
