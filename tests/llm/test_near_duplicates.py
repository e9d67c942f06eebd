"""Test near-duplicate grouping against an all-pairs comparison, and set sketch properties."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import documents, generate_words
from tests.support import collect_sorted_rows
from tidewell.llm import near_duplicates, set_sketch
from tidewell.llm.arrays import mix


def brute_force(texts: dict[int, list[str]], threshold_pct: int) -> list[tuple]:
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for doc_id, words in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


def replace_random_words(words: list[str], n_edits: int, rng: Random) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"e{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("percent, block_shingles", [(85, 3000), (80, 10**6)])
def test_groups_match_brute_force(wide_spark, monkeypatch, percent, block_shingles):
    monkeypatch.setattr(near_duplicates, "_VISITORS_PER_WAVE", 10)
    rng = Random(percent)
    texts = [
        replace_random_words(generate_words(1, 150), rng.randrange(5), rng)
        for _ in range(150)
    ]
    chain = generate_words(2, 600)
    texts += [chain[start : start + 100] for start in range(0, 500, 7)]
    texts += [
        generate_words(3, 60) + generate_words(seed, seed % 20)
        for seed in range(100, 160)
    ]
    texts += [
        generate_words(4, 104),
        generate_words(4, percent + 4),
        generate_words(5, 104),
        generate_words(5, percent + 3),
    ]
    texts += [["a"], ["a"], ["a", "b"], ["a"] * 5, ["a"] * 9]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = documents(wide_spark, texts.items())
    groups = near_duplicates.find_duplicate_groups(
        docs, percent / 100, block_shingles=block_shingles
    )
    assert collect_sorted_rows(groups) == brute_force(texts, percent)


@pytest.mark.parametrize(
    "own_words, n_groups", [(1, 1), (15, 3000)], ids=["copies", "template"]
)
def test_candidate_count_is_bounded_for_many_similar_documents(
    wide_spark, monkeypatch, own_words, n_groups
):
    candidate_counts = []
    original_link = near_duplicates._link
    monkeypatch.setattr(
        near_duplicates,
        "_link",
        lambda *args: candidate_counts.append(args[0].count()) or original_link(*args),
    )
    rows = [
        (doc_id, generate_words(1, 100) + [f"{doc_id}-{n}" for n in range(own_words)])
        for doc_id in range(3000)
    ]
    groups = near_duplicates.find_duplicate_groups(
        documents(wide_spark, rows), block_shingles=30_000
    )
    assert collect_sorted_rows(groups.select("component_id").distinct()) == [
        (i,) for i in range(n_groups)
    ]
    assert sum(candidate_counts) < 2 * 3000


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = generate_words(1, 150_000)
    rows = [
        (1, long_text),
        (2, long_text[:-9]),
        (3, long_text[:99] + generate_words(2, 150_000)),
        (4, None),
        (5, None),
    ]
    rows += [(6, " "), (7, "Ab\tc"), (7, "Ab\tc"), (8, "aB c\n"), (None, "ab c")]
    rows += [(9, "É"), (10, "é")]
    docs = documents(spark, rows)
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (9,),
        (10,),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0


def test_sketches_merge_and_estimate_similarity():
    elements = mix(np.arange(3000, dtype=np.uint64))
    sets = [elements[:2000], elements[1000:], elements[:1800], elements, elements[:0]]
    left, right, subset, union, empty = sketches = set_sketch.compute_sketches(sets)
    assert (
        (np.maximum(left, right) == union).all()
        and (subset <= left).all()
        and not empty.any()
    )
    sizes = np.array([2000, 1800])
    estimates, is_candidate = set_sketch.estimate_jaccard(
        left, 2000, sketches[1:3], sizes, 0.85
    )
    assert estimates == pytest.approx([1 / 3, 0.9], abs=0.08)
    assert is_candidate.tolist() == [False, True]
