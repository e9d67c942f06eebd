"""Tests for toxic passage detection on synthetic insults and for the maximal segment scan."""

from itertools import accumulate, combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, make_df, generate_words
from tests.support import collect_sorted_rows
from tidewell.llm import jobs, toxicity
from tidewell.llm.tables import read_table

INSULTS = ["blarg", "snerk", "grunk", "zorp"]


def labels(spark, rows):
    labels_df = make_df(spark, rows, "doc_id BIGINT, label INT")
    return labels_df.withColumn("toxic", labels_df["label"])


def best_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, end + 1), 2)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *best_segments(scores, start, a),
        (a, b, score),
        *best_segments(scores, b, end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert toxicity.find_maximal_segments(steps) == best_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(wide_spark) -> toxicity.ToxicityModel:
    rng = Random(1)
    rows = [(doc_id, generate_words(doc_id, 40, 300)) for doc_id in range(300)]
    rows += [
        (doc_id, generate_words(doc_id, 40, 300) + rng.choices(INSULTS, k=3))
        for doc_id in range(300, 350)
    ]
    repeated_words = [*generate_words(1, 40), "harmless", "zorp", "blarg"]
    rows += [
        (doc_id, [*repeated_words, f"x{doc_id}"]) for doc_id in range(350, 550)
    ] + [(600, None), (None, "a")]
    label_rows = [(doc_id, int(doc_id >= 300)) for doc_id in range(601)]
    label_rows += [(300, 0), (None, 1), (1, None), (2, 7)]
    return toxicity.train(documents(wide_spark, rows), labels(wide_spark, label_rows))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Blarg, SNERK é grunk zorp"
    second = "zorp zorp — grunks blarg snerk"
    filler = " ".join(generate_words(1, 60_000, 300))
    text = f"😀 İ {filler} {first}! {filler} “{second}”"
    row = toxicity.score_documents(documents(spark, [(1, text)]), model).first()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "w1"),
        (3, "harmless " * 9),
        (4, generate_words(9, 50_000, 300)),
    ]
    rows += [
        (5, "you snerk, you zorp"),
        (5, "you snerk, you zorp"),
        (6, "w2"),
        (6, "w2"),
    ]
    corpus_df = documents(spark, rows)
    filtered_df = toxicity.drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
        (6,),
    ]
    assert toxicity.score_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(doc_id, 1) for doc_id in range(20)]])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, marks):
    corpus_df = documents(
        spark, [(doc_id, [*generate_words(doc_id, 9), "zorp"]) for doc_id in range(20)]
    )
    scored_df = toxicity.score_documents(
        corpus_df, toxicity.train(corpus_df, labels(spark, marks))
    )
    assert all(0 <= row.score <= 0.5 for row in scored_df.collect())


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(labeled_df.groupBy("toxic", "predicted").count())
    }
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.9
    assert counts[1, 1] / (counts[1, 1] + counts.get((0, 1), 0)) > 0.9
