"""Test the corpus jobs and pipeline on sample, edge-case and empty tables."""

import math
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, generate_words
from tests.support import assert_same_rows, collect_sorted_rows
from tidewell.llm import jobs, pieces
from tidewell.llm.__main__ import JOBS, main
from tidewell.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    TABLES,
    read_table,
    get_tokenizer_path,
)
from tidewell.registry import get_sql_definition
from tidewell.sources.schemas import to_ddl
from tidewell.storage import scratch
from tidewell.storage.scratch import materialize

JOBS_WITH_SQL = [
    jobs.repeated_passages,
    jobs.nearest_vectors,
    jobs.near_duplicate_groups,
]


def write_tables(output_dir, **tables) -> str:
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Synthetic corpus with nulls, exact and near duplicates, a benchmark leak and a fake secret."""
    text = " ".join(generate_words(1, 200))
    item = " ".join(generate_words(2, 20))
    texts = [None, "", " \x0b\t", text, text.upper(), f"{text}\r\n é", f"a {item}"]
    texts += ["token=s3cr3tV4lue  😀", " ".join(generate_words(3, 30_000))]
    vectors = [
        [0.5, -0.25],
        None,
        [None],
        [math.nan],
        [],
        [1.0],
        [1.0],
        [0.1, 0.2, 0.3],
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=enumerate(texts),
        labels=[(0, None, 1), (3, None, None), (8, 1, 0)],
        benchmark=[(None, item), (1, None), (1, "")],
        pages=[(0, None), (1, "")],
        embeddings=enumerate(vectors * 7),
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_job_matches_sql_definition(request, spark, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(data_dir, get_sql_definition(job))
    )


def test_jobs_handle_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    def summarize_outputs(job) -> tuple[bool, int]:
        return len(job(spark, odd_corpus).toArrow()) > 0, len(
            job(spark, empty_corpus).toArrow()
        )

    jobs_without_sql = [job for job in JOBS.values() if job not in JOBS_WITH_SQL]
    with ThreadPoolExecutor() as pool:
        assert set(
            pool.map(summarize_outputs, [*jobs_without_sql, corpus_pipeline.run])
        ) == {(True, 0)}


def test_cli_runs_job(spark, odd_corpus, tmp_path, path):
    main(
        [
            "token_totals",
            odd_corpus,
            "--output",
            str(tmp_path / "totals"),
            "--save",
            path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(path), "n_documents") == [(9,)]


def test_token_files_match_reference_tokenizer(spark, sample_dir):
    rows = run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pydict()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    ids = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(rows["text"], add_special_tokens=False)
    ]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(
        rows["doc_id"], accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert collect_sorted_rows(jobs.token_id_files(spark, sample_dir)) == list(expected)


def test_contamination_flags_match_substring_search(spark, sample_dir):
    def read_normalized_texts(table: str) -> dict[int, str]:
        keys, texts, *_ = run_sql(sample_dir, f"FROM {table}").to_pydict().values()
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in zip(keys, texts)
        }

    items = read_normalized_texts("benchmark").values()
    texts = read_normalized_texts("documents")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    actual = collect_sorted_rows(
        jobs.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    )
    assert actual == sorted(expected) and any(
        is_contaminated for _, is_contaminated in actual
    )


def test_stages_handle_duplicate_rows_and_conflicting_columns(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    docs = docs.union(docs).withColumns({name: lit(1) for name in CONFLICTING_COLUMNS})
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
        assert docs.columns == columns
    assert len(ids_by_stage["toxicity"]) == 18
    assert ids_by_stage["near_duplicates"] == [0, 1, 2, 3, 6, 7, 8]
    assert (
        ids_by_stage["decontamination"] == ids_by_stage["secrets"] == [0, 1, 2, 3, 7, 8]
    )
    assert collect_sorted_rows(docs.where("doc_id = 7"), "text", "n_chars") == [
        ("token=<SECRET>  😀", 17)
    ]

    samples = corpus_pipeline.encode(spark, docs, odd_corpus)
    text = pieces.decode("ids", pieces.PieceModel(get_tokenizer_path(PIECE_MODEL)))
    decoded = samples.select("doc_id", text).distinct()
    assert collect_sorted_rows(decoded) == collect_sorted_rows(
        docs.fillna(""), "doc_id", "text"
    )


def test_toxicity_stage_drops_documents_predicted_toxic(spark, sample_dir):
    non_toxic_df = corpus_pipeline.drop_toxic(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    predictions = dict(
        collect_sorted_rows(
            jobs.toxicity_scores(spark, sample_dir), "doc_id", "predicted"
        )
    )
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id, is_toxic in predictions.items() if not is_toxic
    ]
    assert any(predictions.values())


@pytest.mark.parametrize("job", [jobs.near_duplicate_groups, corpus_pipeline.run])
def test_cleans_up_intermediate_results(spark, odd_corpus, path, monkeypatch, job):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: path)
    assert job(spark, odd_corpus).count() > 0
    assert len(list(Path(path).rglob("step-*"))) == 1
