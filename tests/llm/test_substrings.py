"""Test substring deduplication against a brute-force sliding window scan."""

from random import Random

import pytest

from tests.llm.support import documents, generate_words
from tests.support import largest_partition_share, collect_sorted_rows
from tidewell.llm import parcels
from tidewell.llm.substrings import remove_duplicate_substrings


def brute_force(texts: dict[int, list[str]], window: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, words in sorted(texts.items()):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        match_starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed[doc_id] = {
            start + offset for start in match_starts for offset in range(window)
        }
        seen.update(ngrams)
    return removed


@pytest.mark.parametrize("window, direct_shards", [(1, 99), (4, 99), (13, 99), (13, 2)])
def test_removal_matches_brute_force(wide_spark, monkeypatch, window, direct_shards):
    monkeypatch.setattr(parcels, "MAX_DIRECT_SHARDS", direct_shards)
    rng = Random(window)
    texts = {
        doc_id: generate_words(doc_id, rng.randrange(60), 2)
        for doc_id in range(-20, 40)
    }
    for seed in range(40, 200):
        source = rng.choice(list(texts.values()))
        start = rng.randrange(30)
        copied_words = source[start : start + rng.randrange(5, 30)]
        texts[seed * rng.choice([1, -1])] = (
            generate_words(seed, seed % 9)
            + copied_words
            + generate_words(seed + 999, 25)
        )
    expected = brute_force(texts, window)

    docs = documents(wide_spark, texts.items())
    result = remove_duplicate_substrings(docs, window, shard_bytes=3000).collect()
    assert len(result) == len(texts)
    for row in result:
        words, removed = texts[row.doc_id], expected[row.doc_id]
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {
            i for span in row.repeats for i in range(span.start, span.end)
        } == removed
        for start, end, source_id, source_start in row.repeats:
            assert source_id < row.doc_id
            assert texts[source_id][source_start:][: end - start] == words[start:end]


def test_extends_match_to_full_duplicate_span_in_long_text(spark):
    long_text = generate_words(1, 200_000)
    result = remove_duplicate_substrings(
        documents(spark, [(1, long_text), (2, ["é\n", *long_text[3:-2], "\tz"])])
    )
    assert collect_sorted_rows(result.filter("doc_id = 2"), "text", "repeats") == [
        ("é\n  \tz", [(1, 199_996, 1, 3)])
    ]


def test_handles_nulls_duplicate_rows_and_repeats_within_document(spark):
    words = generate_words(2, 13)
    rows = [
        (1, words * 2),
        (1, words * 2),
        (None, words),
        (3, None),
        (4, " \n"),
        (5, words[:12]),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        "doc_id",
        "n_words",
        "n_removed",
    ) == [
        (None, 13, 13),
        (1, 26, 0),
        (1, 26, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 12, 0),
    ]


def test_many_duplicates_do_not_skew_partitions(wide_spark):
    duplicates_df = documents(
        wide_spark, [(doc_id, generate_words(3, 20)) for doc_id in range(2000)]
    )
    result = remove_duplicate_substrings(duplicates_df, shard_bytes=5000)
    assert collect_sorted_rows(result.filter("n_removed < 20"), "doc_id") == [(0,)]
    assert largest_partition_share(result) < 0.3


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
