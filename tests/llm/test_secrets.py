"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import re
from collections import Counter
from random import Random

from tests.llm.support import make_df
from tests.support import collect_sorted_rows
from tidewell.llm import jobs, secrets

HEX, OTHER_HEX = (hashlib.sha1(seed).hexdigest() for seed in (b"one", b"two"))
PROVIDER_TOKEN = "ghp_" + "aB3dE5gH7jK9mN1pQ2sT4vW6"

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_documents_df(spark, rows):
    return make_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")


def brute_force(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(label for *_, label in spans)
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_brute_force(wide_spark, path):
    rng = Random(1)
    parts = [
        "Token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        "abc",
        "😀",
        "é",
        " ",
        "\n",
        "AKIA",
    ]
    parts += ["ABCDEFGH", HEX[:12], HEX, "secret="]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [None, "", "token:token:abcdefg", f"😀 token = '{HEX}'\n" * 10_000]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    make_documents_df(wide_spark, rows).write.parquet(f"{path}/documents.parquet")
    findings = jobs.secret_findings(wide_spark, path).drop("n_live", "n_example")
    assert collect_sorted_rows(findings) == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]


def test_reports_overlapping_assignment_and_access_key_spans(spark, path):
    rows = [(1, "é api_key: AKIA" + "B2" * 8, None)]
    make_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    assert collect_sorted_rows(jobs.secret_findings(spark, path), "spans") == [
        ("assign:2:31,access:11:31",)
    ]


def test_assignment_span_includes_name_and_url_span_covers_only_password(spark, path):
    rows = [(1, f"😀 Token = '{HEX}' db://user:p4ssW0rd9@host secret=short", None)]
    make_documents_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    base_spans = "assign:2:51,hex:11:51"
    actual = collect_sorted_rows(
        jobs.secret_findings(spark, path), "n_assign", "base_sha256", "spans"
    )
    assert actual == [
        (1, hashlib.sha256(base_spans.encode()).hexdigest(), f"{base_spans},url:63:72")
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(wide_spark):
    rows = [
        (doc_id, f"{HEX} {PROVIDER_TOKEN}", f"owner{doc_id}") for doc_id in range(3)
    ]
    rows += [
        (doc_id, f"{OTHER_HEX} {PROVIDER_TOKEN}x", "leaker") for doc_id in range(10, 30)
    ]
    rows += [(40, "password = changeme", None)] * 2
    findings = secrets.find_secrets(make_documents_df(wide_spark, rows)).filter(
        "doc_id IN (0, 10, 40)"
    )
    columns = "doc_id", "kind", "n_repositories", "n_owners", "verdict", "is_reported"
    assert collect_sorted_rows(findings, *columns) == [
        (0, "hex", 3, 3, "example", True),
        (0, "provider", 3, 3, "example", False),
        (10, "hex", 20, 1, "live", True),
        (10, "provider", 20, 1, "live", True),
        (40, "assign", 1, 1, "placeholder", True),
    ]


def test_redacts_only_secret_values(spark):
    cases = [
        (1, f'é😀 token = "{HEX}" ü {OTHER_HEX}', 'é😀 token = "<SECRET>" ü <SECRET>'),
        (1, "password: changeme!", "password: <EXAMPLE>!"),
        (1, "password: changeme!", "password: <EXAMPLE>!"),
        (None, f"secret=x{HEX}-{OTHER_HEX}y z", "secret=<SECRET> z"),
        (
            2,
            "db://user:p4ssW0rd9@host " + PROVIDER_TOKEN,
            "db://user:<SECRET>@host <SECRET>",
        ),
        (3, f"{HEX} é " * 10_000, "<SECRET> é " * 10_000),
        (4, "nothing here", "nothing here"),
        (5, "", ""),
        (6, None, None),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text, "one owner") for doc_id, text, _ in cases]
    )
    redacted = secrets.redact(docs, secrets.find_secrets(docs))
    assert redacted.columns == docs.columns
    actual = collect_sorted_rows(redacted, "doc_id", "text", "spans")
    assert Counter(actual) == Counter(
        (doc_id, expected, "extra") for doc_id, _, expected in cases
    )


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert secrets.redact(empty_df, secrets.find_secrets(empty_df)).count() == 0
