"""Vectorized tokenization of text batches into 64-bit hashes, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from tidewell.llm.arrays import GOLDEN_GAMMA, flatten_bytes, mix, parent_indices

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one sequence.

    Attributes:
        data: The concatenated bytes of the texts, with a space after each text.
        text_offsets: The byte offset of each text in `data`.
        starts, ends: The start and end byte offsets of each word in `data`.
        offsets: The number of words before each text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = _flatten_with_spaces(texts)
        return cls._runs(data, offsets, (data != 32) & (data - 9 > 4))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercased runs of Unicode letters, marks and digits."""
        data, offsets = _flatten_with_spaces(pc.utf8_lower(texts))
        is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        is_word_byte[_find_non_ascii_separators(data)] = False
        return cls._runs(data, offsets, is_word_byte)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_length` bytes."""
        sizes = self.ends - self.starts
        sizes = np.minimum(sizes, prefix_length) if prefix_length else sizes
        u64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = sizes.view(np.uint64) * GOLDEN_GAMMA
        hashes = mix(
            hashes + (u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] :][: sizes[idx]]
            )
        return hashes

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the window of `size` words starting at each word, truncated at its text's end."""
        positions = np.arange(len(self.starts)) + self.owners * size
        padded = np.zeros(len(positions) + len(self.offsets) * size, np.uint64)
        padded[positions] = self.hashes()
        rolling = padded[:-size].copy()
        for step in range(1, size):
            rolling *= GOLDEN_GAMMA
            rolling += padded[step : step - size]
        return mix(rolling[positions])

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.starts)) - np.repeat(self.offsets[:-1], self.counts)

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of `size` words within their text."""
        return np.arange(len(self.starts)) + size <= np.repeat(
            self.offsets[1:], self.counts
        )

    def shingles(self, size: int) -> list[np.ndarray]:
        """Return each text's `size`-word shingle hashes; a shorter text forms a single shingle."""
        hashes = self.window_hashes(size)
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return [
            hashes[start : start + n]
            for start, n in zip(self.offsets, counts, strict=False)
        ]


def _flatten_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def _find_non_ascii_separators(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of non-ASCII punctuation, symbols and whitespace."""
    positions = np.flatnonzero(data > 127)
    non_ascii = data[positions].tobytes().decode()
    masked = regex.sub(
        r"[^\p{L}\p{M}\p{N}]+", lambda m: " " * len(m[0].encode()), non_ascii
    )
    return positions[np.frombuffer(masked.encode(), np.uint8) == 32]
