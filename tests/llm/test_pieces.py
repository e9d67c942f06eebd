"""Test segmentation sampling against full enumeration, and decoding against SentencePiece."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import documents, make_df, generate_words
from tests.support import collect_sorted_rows
from tidewell.llm import pieces
from tidewell.llm.arrays import mix
from tidewell.llm.lattice import Lattice, Vocabulary
from tidewell.llm.tables import PIECE_MODEL, get_tokenizer_path

SCORES = {
    "a": -1.0,
    "b": -1.5,
    "ab": -2.0,
    "ba": -3.0,
    "é": -1.0,
    " ": -0.5,
    " a": -1.0,
}
PIECES = {piece: piece_id for piece_id, piece in enumerate(SCORES)}
TOY_VOCABULARY = Vocabulary(PIECES, np.array([*SCORES.values(), -9.0]), [len(SCORES)])


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.PieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def segmentation_probabilities(text: str) -> dict[tuple, float]:
    def enumerate_segmentations(suffix: str):
        if not suffix:
            yield (), 1.0
        for piece in filter(suffix.startswith, SCORES):
            for ids, weight in enumerate_segmentations(suffix[len(piece) :]):
                yield (PIECES[piece], *ids), weight * math.exp(SCORES[piece])

    weights = dict(enumerate_segmentations(text))
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample_segmentations(text: str, k: int, n_trials: int) -> list[list]:
    seeds = mix(np.arange(n_trials, dtype=np.uint64))
    return list(Lattice(TOY_VOCABULARY, pa.array([text] * n_trials)).sample(seeds, k))


def test_large_k_returns_every_segmentation_once():
    expected = segmentation_probabilities("ababé aba")
    for samples in sample_segmentations("ababé aba", 50, 20):
        assert len(samples) == len(expected) and all(
            sample.log_inclusion == 0 for sample in samples
        )
        actual = {
            tuple(sample.ids): math.exp(sample.log_probability) for sample in samples
        }
        assert actual == pytest.approx(expected)


def test_samples_without_replacement_with_unbiased_weights():
    probabilities = segmentation_probabilities("aba a")
    n_trials = 20_000
    trials = sample_segmentations("aba a", 3, n_trials)
    observed = Counter(
        tuple(tuple(sample.ids) for sample in samples) for samples in trials
    )
    for first, second, third in permutations(probabilities, 3):
        p = probabilities[first]
        q = probabilities[second]
        r = probabilities[third]
        expected = n_trials * p * q / (1 - p) * r / (1 - p - q)
        assert (
            abs(observed.pop((first, second, third), 0) - expected)
            < 4.5 * math.sqrt(expected) + 1
        )
    assert not observed
    estimates = defaultdict(float)
    for sample in (sample for samples in trials for sample in samples):
        estimates[tuple(sample.ids)] += (
            math.exp(sample.log_probability - sample.log_inclusion) / n_trials
        )
    assert estimates == pytest.approx(probabilities, rel=0.06)


def test_unknown_character_is_single_piece_without_byte_fallback():
    assert [sample.ids.tolist() for sample in sample_segmentations("a😀", 3, 1)[0]] == [
        [0, len(SCORES)]
    ]


def test_samples_are_distinct_and_round_trip(spark, model, library):
    texts = [
        "Hello  wörld\n\t 😀𝕏\x00 <s> ",
        " a",
        "a" * 3000,
        " ".join(generate_words(1, 60_000)),
        "中文",
    ]
    rows = pieces.sample_segmentations(documents(spark, enumerate(texts)), model, k=4)
    rows = rows.withColumn("decoded", pieces.decode("ids", model)).collect()
    assert all(
        row.decoded == library.decode(row.ids) == texts[row.doc_id] for row in rows
    )
    assert all(row.is_lossless and row.log_inclusion <= 0 for row in rows)
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in rows}
    )
    assert (
        distinct_counts
        == Counter(row.doc_id for row in rows)
        == {0: 4, 1: 3, 2: 4, 3: 4, 4: 1}
    )


def test_sampling_depends_only_on_row_and_seed(spark, model):
    rows = [(doc_id, "the same words in every single document") for doc_id in range(20)]
    other_rows = [(doc_id, generate_words(doc_id, 30)) for doc_id in range(20, 60)]
    baseline = collect_sorted_rows(
        pieces.sample_segmentations(documents(spark, rows), model)
    )
    combined_df = pieces.sample_segmentations(
        documents(spark, other_rows + rows).coalesce(1), model
    )
    assert collect_sorted_rows(combined_df.filter("doc_id < 20")) == baseline
    assert len({tuple(ids) for _, rank, ids, *_ in baseline if rank == 1}) > 5
    assert (
        collect_sorted_rows(
            pieces.sample_segmentations(documents(spark, rows), model, seed=1)
        )
        != baseline
    )


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "some words"), (None, "some words"), (3, "a▁b")]
    actual = collect_sorted_rows(
        pieces.sample_segmentations(documents(spark, rows), model, k=1)
    )
    assert actual[0] == actual[1] and not actual[4][-1]
    assert actual[2:4] == [(1, 1, [], 0.0, 0.0, True), (2, 1, [], 0.0, 0.0, True)]
    assert pieces.sample_segmentations(documents(spark, []), model).count() == 0


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model, library):
    rng = Random(1)
    id_pool = [0, 1, 2, 35, 198, 172, 259, 28705, *rng.sample(range(32_000), 12)]
    sequences = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(2000)]
    invalid_sequences = [None, [5, None], [32_000], [-1]]
    ids_df = make_df(
        spark, enumerate(sequences + invalid_sequences), "n INT, ids ARRAY<INT>"
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("n", pieces.decode("ids", model))
        )
    ]
    assert (
        decoded
        == [library.decode(ids) if ids else "" for ids in sequences] + [None] * 4
    )
