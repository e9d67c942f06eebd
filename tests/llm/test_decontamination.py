"""Test leak detection on injected benchmark items, and retrieval against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, make_df, generate_words
from tests.support import collect_sorted_rows
from tidewell.llm import decontamination
from tidewell.llm.wand import BlockMaxIndex

QUESTIONS = {key: generate_words(key, 15 + key) for key in range(1, 30)}
ANSWERS = {key: generate_words(100 + key, 6) for key in QUESTIONS}


def items(spark, rows=None):
    rows = (
        [(key, QUESTIONS[key], ANSWERS[key]) for key in QUESTIONS]
        if rows is None
        else rows
    )
    texts = [
        (key, *(part and " ".join(part) for part in parts)) for key, *parts in rows
    ]
    return make_df(spark, texts, "item_id BIGINT, question STRING, answer STRING")


@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_retrieval_matches_brute_force(threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 100, (60, 101)) * (rng.random((60, 101)) < 0.2)
    query_mask = rng.random((3000, 60)) < 0.25
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[terms, entries])
    queries, terms = np.nonzero(query_mask)
    actual = index.retrieve(queries, index.codes(terms), threshold)
    scores = query_mask @ impacts
    expected = [
        [*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert expected and sorted(actual.tolist()) == expected


@pytest.mark.parametrize("index_words", [400, 10**6])
def test_detects_leaks_at_any_offset_without_false_positives(wide_spark, index_words):
    injected_items = {pos: 1 + pos % 29 for pos in range(140)}
    rows = [
        (
            pos,
            generate_words(500 + pos, pos)
            + QUESTIONS[key]
            + ANSWERS[key]
            + generate_words(900 + pos, pos % 70),
        )
        for pos, key in injected_items.items()
    ]
    rows += [(doc_id, generate_words(doc_id, 300)) for doc_id in range(200, 300)]
    rows += [
        (300, sorted(QUESTIONS[9] + ANSWERS[9])),
        (301, ANSWERS[9]),
        (302, QUESTIONS[29][:12]),
    ]
    docs = documents(wide_spark, rows)
    leaks = decontamination.find_leaks(docs, items(wide_spark), index_words=index_words)
    expected = [(pos, key, 1.0, 1.0, 1.0) for pos, key in injected_items.items()]
    assert collect_sorted_rows(leaks.drop("passage")) == expected


def test_score_is_normalized_by_item_bm25_self_score(spark):
    texts = {key: QUESTIONS[key] + ANSWERS[key] for key in QUESTIONS}
    doc_freq = Counter(word for words in texts.values() for word in set(words))
    length_ratio = len(texts[9]) * len(texts) / sum(map(len, texts.values()))
    weights = {
        word: math.log(1 + (len(texts) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        * (tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length_ratio)))
        for word, tf in Counter(texts[9]).items()
    }
    expected_score = sum(weights[word] for word in set(QUESTIONS[9])) / sum(
        weights.values()
    )
    leak = decontamination.find_leaks(
        documents(spark, [(1, QUESTIONS[9])]), items(spark)
    ).first()
    assert leak[1:5] == (9, pytest.approx(expected_score, abs=1e-4), 1.0, 0.0)


def test_handles_obfuscated_long_and_edge_case_rows(spark):
    long_question = generate_words(7, 2000)
    question = QUESTIONS[20]
    benchmark = [
        (1, question, None),
        (1, question, None),
        (2, long_question, ["yes"]),
        (3, None, None),
    ]
    benchmark += [
        (4, ["no"], ["yes"]),
        (None, generate_words(40, 12), generate_words(41, 90)),
    ]
    rows = [(1, "“" + " | ".join(question).upper() + "”")]
    rows += [(2, [*question[:17], "x", *question[18:]])]
    rows += [
        (3, generate_words(50, 150_000) + question),
        (4, long_question[700:900]),
        (5, generate_words(40, 12)),
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, "no yes"),
        (8, "no yes"),
        (9, question),
        (9, question),
    ]
    docs = documents(spark, rows)
    benchmark = items(spark, benchmark)
    flagged_df = decontamination.flag_documents(
        docs, decontamination.find_leaks(docs, benchmark)
    )
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "n_items"
    ) == [
        (doc_id, item_id, 1)
        for doc_id, item_id in [
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 2),
            (5, None),
            (9, 1),
            (9, 1),
        ]
    ]
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(6,), (7,), (8,), (8,)]


def test_uses_last_sentence_of_passage_as_answer(spark):
    passages = make_df(
        spark, enumerate(["A b. C?\nD e. ", "One.", None]), "item_id INT, text STRING"
    )
    actual = collect_sorted_rows(decontamination.items_from_passages(passages))
    assert actual == [(0, "A b. C?\n", "D e. "), (1, "", "One."), (2, "", "")]


def test_handles_empty_documents_or_benchmark(spark):
    assert decontamination.find_leaks(documents(spark, []), items(spark)).count() == 0
    assert decontamination.drop_contaminated(
        documents(spark, [(1, "a")]), items(spark, [])
    ).count()
