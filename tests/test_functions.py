"""The column functions, value by value. All broken texts here are made up for the tests."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import at, uuid
from tidewell.functions import csv_records, json_text, json_values, text, times
from tidewell.operators.frames import from_rows
from tidewell.session import configure_session

# In New York, DST makes the first timestamp nonexistent and the second ambiguous.
DST_GAP_TIME = at("03-09 02:30:00.250")
DST_OVERLAP_TIME = at("11-02 01:30")
TIMES = [
    DST_GAP_TIME,
    DST_OVERLAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(9999, 12, 26),
]


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each value and collects the results."""

    def apply(function, values, sql_type="STRING"):
        df = from_rows(
            configure_session(spark), [[value] for value in values], f"value {sql_type}"
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply


def test_is_uuid_ignores_case_and_requires_full_match(evaluate):
    valid = uuid(1)
    invalid = [
        valid + "\n",
        " " + valid,
        valid[:-1],
        valid.replace("-", ""),
        "g" + valid[1:],
        "",
    ]
    assert evaluate(text.is_uuid, [valid, valid.upper(), None]) == [True, True, None]
    assert not any(evaluate(text.is_uuid, invalid))


def test_parse_integer_accepts_only_sign_and_digits_within_64_bits(evaluate):
    assert evaluate(text.parse_integer, ["+007", str(-(2**63))]) == [7, -(2**63)]
    assert set(
        evaluate(text.parse_integer, [" 7", "7.0", "1e3", "", "٣", str(2**63)])
    ) == {None}


def test_parse_decimal_is_stricter_than_cast(evaluate):
    assert evaluate(text.parse_decimal, ["-1.5e2", ".5", "5."]) == [-150.0, 0.5, 5.0]
    assert set(
        evaluate(text.parse_decimal, ["NaN", "Infinity", "1f", "12,5", " 1", "."])
    ) == {None}


def test_decode_utf8_replaces_invalid_bytes_like_python(evaluate):
    data = [b"caf\xc3\xa9", b"\xff\xfe", b"cut \xe2\x82", b"\xed\xa0\x80", b""]
    expected = [value.decode(errors="replace") for value in data]
    assert evaluate(text.decode_utf8, data, "BINARY") == expected


def test_names_and_phrases_are_normalised(evaluate):
    assert evaluate(text.split_names, [" A,b , A,,a"]) == [["A", "b", "a"]]
    assert evaluate(text.search_phrase, ["\tRed \n LAMP  "]) == ["red lamp "]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.iso_text, datetime.isoformat),
        (times.hour_of, lambda ts: ts.replace(minute=0, second=0, microsecond=0)),
        (times.week_of, lambda ts: date.fromordinal(ts.toordinal() - ts.weekday())),
        (times.month_of, lambda ts: ts.date().replace(day=1)),
        (lambda ts: times.as_wall_time(times.as_instant(ts)), lambda ts: ts),
    ],
    ids=["iso_text", "hour_of", "week_of", "month_of", "instant_round_trip"],
)
def test_time_functions_ignore_session_time_zone(evaluate, function, expected):
    assert evaluate(function, TIMES, "TIMESTAMP_NTZ") == [expected(ts) for ts in TIMES]


def test_durations_preserve_fractional_seconds_across_dst_transition(evaluate):
    def seconds_since_3am(ts):
        return times.seconds_between(times.timestamp(at("03-09 03:00")), ts)

    assert evaluate(seconds_since_3am, [DST_GAP_TIME], "TIMESTAMP_NTZ") == [
        Decimal("-1799.75")
    ]


def test_parse_json_requires_exactly_one_value(evaluate):
    def get_json_type(value):
        return json_values.type_name(json_values.parse_json(value))

    valid = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        '"]"': "string",
        "1e400": "number",
        "false": "boolean",
        "null": "null",
    }
    invalid = [
        "",
        "{",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "1}",
        '1,"b":2',
        "{'a':1}",
        "NaN",
        '"\t"',
    ]
    assert evaluate(get_json_type, valid) == list(valid.values())
    assert set(evaluate(get_json_type, invalid)) == {None}


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (json_values.as_string, {'"7"': "7", "7": None, "null": None}),
        (json_values.as_number, {"7": 7.0, "2.5e0": 2.5, '"7"': None, "true": None}),
        (json_values.as_lenient_number, {'" 1.5 "': 1.5, "2": 2.0, '"12,5"': None}),
        (
            json_values.as_strings,
            {'["a", null]': ["a", None], "[]": [], '["a", 1]': None},
        ),
        (
            json_values.as_time,
            {
                '{"$date": "2025-03-09T02:30:00.25Z"}': DST_GAP_TIME,
                '{"$date": "2025-02-30T00:00:00Z"}': None,
                '{"$date": "2025-01-01"}': None,
                '"2025-01-01T00:00:00Z"': None,
            },
        ),
    ],
)
def test_json_conversions_respect_types(evaluate, convert, cases):
    converted = evaluate(lambda value: convert(json_values.parse_json(value)), cases)
    assert converted == list(cases.values())


def test_json_equality_keys_match_iff_values_are_equal(evaluate):
    groups = [
        [
            '{"a":500,"b":"é"}',
            '{ "b": "\\u00e9", "a": 5e2 }',
            '{"a":1,"b":"é","a":500.00}',
        ],
        ['{"a":"500","b":"é"}'],
        ['{"a":500,"b":"é","c":null}'],
        ["0", "-0.0", "0e9"],
        ["0.05", "5E-2", "0.0005e+2"],
        ["-0.05"],
        ["[1,2]"],
        ["[2,1]"],
        ["1" * 50],
        ["1" * 49 + "2"],
    ]
    texts = [raw_json for group in groups for raw_json in group]
    keys = dict(zip(texts, evaluate(json_text.equality_key, texts), strict=True))
    assert all(len({keys[raw_json] for raw_json in group}) == 1 for group in groups)
    assert len(set(keys.values())) == len(groups)

    for raw_json, normalised in zip(
        texts, evaluate(json_text.normal_form, texts), strict=True
    ):
        assert json.loads(normalised, parse_float=Decimal) == json.loads(
            raw_json, parse_float=Decimal
        )


def test_split_record_matches_python_csv_reader(evaluate):
    lines = [
        'a,"b,""c""",d\\',
        " a , b ,",
        '"",x',
        'a,"cut, off',
        'a,"cut ""',
        "a",
        "a," * 30_000,
    ]
    expected = [
        tuple(field or None for field in [*next(csv.reader([line])), "", ""][:3])
        for line in lines
    ]
    assert (
        evaluate(lambda line: csv_records.split_record(line, "xyz"), lines) == expected
    )


def test_validates_csv_quoting_and_field_count(evaluate):
    lines = [
        'a,"b,""c"""',
        "a,b,c",
        'a,b"c',
        'a,"b"c',
        'a,"b',
        '"' + '""' * 50_000 + '",x',
    ]
    assert evaluate(csv_records.is_well_quoted, lines) == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    has_two_fields = evaluate(lambda line: csv_records.has_field_count(line, 2), lines)
    assert has_two_fields == [True, False, False, False, False, True]
