"""Test encoding, token files and token totals against direct calls to the `tokenizers` library."""

import shutil
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, make_df, generate_words
from tidewell.llm import token_counts, token_files
from tidewell.llm.tables import BYTE_TOKENIZER, get_tokenizer_path
from tidewell.llm.tokenizer import TokenizerFile
from tidewell.storage.store import Store


@pytest.fixture(scope="module")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read(get_tokenizer_path(BYTE_TOKENIZER))


def reference_token_ids(tokenizer: TokenizerFile, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    encodings = tokenizer.load().encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_reference(name):
    rng = Random(1)
    tokenizer = TokenizerFile.read(get_tokenizer_path(name))
    parts = [
        *"aZsé9 \n\t\r'.-\x00\x1c\x85\xa0 中😀×",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    batches = pa.table({"text": texts}).to_batches(7000)
    actual = [
        ids
        for _, batch_ids in tokenizer.encode(batches)
        for ids in batch_ids.to_pylist()
    ]
    assert actual == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize("end_id, kind", [(0, "<u2"), (70_000, "<u4")])
def test_shards_contain_all_token_ids_in_document_order(
    wide_spark, tokenizer, path, end_id, kind
):
    rows = [(None, "no id"), (-5, None), (-4, ""), (-3, "a"), (-3, "a"), (-3, "b")]
    rows += [
        (doc_id, " ".join(generate_words(doc_id, 80_000 if doc_id == 9 else doc_id)))
        for doc_id in range(0, 300, 3)
    ]
    docs = documents(wide_spark, rows[::-1])
    token_files.write_tokens(docs, tokenizer, path, end_id, shard_bytes=50_000)
    expected = [
        [*ids, end_id]
        for ids in reference_token_ids(tokenizer, (text for _, text in rows))
    ]

    files = sorted(Path(path).glob("shards/*.bin"))
    flat_ids = np.concatenate([np.memmap(file, kind, "r") for file in files])
    assert len(files) > 3 and flat_ids.tolist() == [
        token_id for ids in expected for token_id in ids
    ]
    # Simulate an orphaned shard left by a failed task attempt.
    shutil.copy(files[0], files[0].with_name("0000000-lost.bin"))
    stored = token_files.read_tokens(wide_spark, path).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    for row, ids in zip(stored, expected, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert flat_ids[row.start : row.start + row.n_tokens].tolist() == ids


def test_writes_empty_output_and_rejects_overwrite(spark, tokenizer, path):
    token_files.write_tokens(documents(spark, []), tokenizer, path, 0)
    assert token_files.read_tokens(spark, path).count() == 0
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, [(1, "a")]), tokenizer, path, 0)


def make_documents_df(spark, rows):
    return make_df(
        spark, rows, "doc_id BIGINT, text STRING, source STRING, lang STRING"
    )


def expected_token_counts(
    tokenizer: TokenizerFile, rows: list[tuple]
) -> dict[tuple, tuple]:
    totals = {}
    for (_, text, *group_key), ids in zip(
        rows, reference_token_ids(tokenizer, (row[1] for row in rows))
    ):
        counts = totals.setdefault((*group_key, tokenizer.version), Counter())
        counts.update(documents=1, tokens=len(ids), size=len((text or "").encode()))
    return {group_key: tuple(counts.values()) for group_key, counts in totals.items()}


def totals(spark, path: str) -> dict[tuple, tuple]:
    return {row[:3]: row[3:] for row in token_counts.read_totals(spark, path).collect()}


def test_totals_reflect_upserts_and_deletes_and_ignore_replays(spark, tokenizer, path):
    rng, current_rows, batches = Random(1), {}, []
    texts = [None, "", "é😀", "two words", " ".join(generate_words(1, 50_000))]
    for batch_id in range(3):
        rows = [
            (doc_id, rng.choice(texts), rng.choice(["a", None, f"s{batch_id}"]), "en")
            for doc_id in rng.sample(range(25), 15)
        ]
        deletes = [
            (doc_id, None, None, None) for doc_id in [None, *rng.sample(range(30), 6)]
        ]
        batches.append(
            (
                make_documents_df(spark, [*rows, rows[0], (None, "x", "a", "en")]),
                make_documents_df(spark, deletes),
            )
        )
        assert token_counts.apply_batch(path, str(batch_id), tokenizer, *batches[-1])
        current_rows |= {row[0]: row for row in rows}
        current_rows = {
            doc_id: row
            for doc_id, row in current_rows.items()
            if (doc_id, None, None, None) not in deletes
        }
        assert not token_counts.apply_batch(path, "0", tokenizer, *batches[0])
        assert totals(spark, path) == expected_token_counts(
            tokenizer, list(current_rows.values())
        )


def test_tracks_totals_per_tokenizer_version(spark, tokenizer, path):
    other_tokenizer = TokenizerFile.read(get_tokenizer_path("word_bpe_49k.json"))
    rows = [(1, "Hello,  World", "a", None), (1, "a", "b", None)]
    for tokenizer_file in tokenizer, other_tokenizer:
        token_counts.apply_batch(
            path, "first", tokenizer_file, make_documents_df(spark, rows)
        )
    token_counts.apply_batch(
        path,
        "second",
        tokenizer,
        make_documents_df(spark, []),
        make_documents_df(spark, rows),
    )
    assert totals(spark, path) == expected_token_counts(other_tokenizer, rows[:1])


def test_batch_can_be_retried_after_failure_before_commit(
    spark, tokenizer, path, monkeypatch
):
    rows = [(1, "some words", "a", "en")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "publish", lambda store: 1 / 0)
        token_counts.apply_batch(
            path, "first", tokenizer, make_documents_df(spark, rows)
        )
    assert totals(spark, path) == {}
    assert token_counts.apply_batch(
        path, "first", tokenizer, make_documents_df(spark, rows)
    )
    assert totals(spark, path) == expected_token_counts(tokenizer, rows)
