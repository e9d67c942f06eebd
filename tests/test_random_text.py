"""Fuzz tests for parsers and writers, using Python's standard library as the reference."""

import csv
import json
import random
from datetime import date

import pytest

from tests.support import collect_sorted_rows
from tidewell.characters import snapshot
from tidewell.functions.csv_records import split_record
from tidewell.functions.json_values import is_json, parse_json
from tidewell.operators.frames import from_rows
from tidewell.session import configure_session
from tidewell.sources.schemas import CHARACTER, to_ddl

SPECIAL_CHARACTERS = "a ,\"'\\\t\n\r#é😀\x00\x1f\x85 \ufeff"
JSON_FRAGMENTS = [*'{}[],:"\\-01 \n', '"a"', '"value"', ".5", "e9", "null", "true"]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def random_special_text(rng: random.Random) -> str:
    return "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(0, 4)))


def test_split_record_matches_csv_module_on_quoted_and_truncated_lines(spark, rng):
    def generate_line() -> str:
        fields = (
            random_special_text(rng).replace('"', '""')
            for _ in range(rng.randint(1, 5))
        )
        full_line = ",".join(f'"{field}"' for field in fields)
        return full_line[: rng.randint(1, 2 * len(full_line))]

    lines = from_rows(spark, [[generate_line()] for _ in range(3000)], "line STRING")
    for text, record in lines.select("line", split_record("line", "xyz")).collect():
        assert list(record) == [
            field or None for field in [*next(csv.reader([text])), "", ""][:3]
        ]


def test_snapshot_round_trip_is_lossless(spark, rng, path):
    def generate_character_row(character_id: int) -> tuple:
        *texts, creators = (random_special_text(rng) or None for _ in range(8))
        return (
            character_id,
            None,
            *texts,
            rng.random() * 10 ** rng.randint(-30, 30),
            creators,
        )

    rows = [generate_character_row(i) for i in range(3000)]
    snapshot_dir = snapshot.export(
        from_rows(spark, rows, to_ddl(CHARACTER)), path, date(2025, 4, 1)
    )
    assert collect_sorted_rows(snapshot.read_typed(spark, snapshot_dir)) == rows


def test_json_validation_matches_json_module(spark, rng):
    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except json.JSONDecodeError:
            return False
        return True

    texts = [
        ["".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(0, 5)))] for _ in range(5000)
    ]
    df = from_rows(configure_session(spark), texts, "text STRING")
    for text, is_parsed in df.select("text", parse_json("text").isNotNull()).collect():
        assert is_parsed == is_valid(text), text

    nested = [
        ["[" * 1001 + text + "]" * 1001] for (text,) in texts[:300] if "]" not in text
    ]
    padded = [[text + " " * 1001] for (text,) in texts]
    objects = [[f'{{"a": 1, "b":{text}}}'] for (text,) in texts]
    df = from_rows(spark, padded + objects + nested, "text STRING")
    for text, is_accepted in df.select("text", is_json("text")).collect():
        assert is_accepted == is_valid(
            text[1000:-1000] if text.endswith("]") else text
        ), text
