"""Tests for word tokenization and hashing, using regular expressions as the reference."""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewell.llm.words import Words

CHARACTERS = st.sampled_from("ab \t\n\x0b\x00\x1cÉé“—😀中9.") | st.characters(
    codec="utf-8"
)
TEXTS = st.lists(st.text(CHARACTERS))


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    assert to_word_lists(words) == [
        regex.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    tokens = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_alphanumeric_words_ignore_case_and_unicode_punctuation(texts):
    texts = pa.array(texts, pa.string())
    expected = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
        for text in pc.utf8_lower(texts).tolist()
    ]
    assert to_word_lists(Words.alphanumeric(texts)) == expected


def test_long_word_hashes_depend_on_every_byte():
    texts = ["x" * i + "y" + "x" * (200 - i) for i in range(201)]
    assert len(set(Words.between_spaces(pa.array(texts * 2)).hashes())) == 201


def test_shingles_are_independent_of_adjacent_texts():
    texts = pa.array(["a b", "c d e f", "", "a b", "x c d e"])
    short, long, empty, duplicate, shifted = Words.between_spaces(texts).shingles(3)
    assert (len(short), len(long), len(empty)) == (1, 2, 0)
    assert short[0] == duplicate[0] and long[0] == shifted[1]
