"""Tests for reports with no exact SQL equivalent and for the long-session code paths."""

import json
import math
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import session
from tests.support import (
    assert_same_rows,
    raw_table,
    collect_sorted_rows,
    run_sql,
    uuid,
    write_tables,
)
from tidewell.analytics import co_views
from tidewell.analytics import jobs as analytics
from tidewell.characters.jobs import character_snapshot_inferred
from tidewell.dumps.jobs import canonical_search_filters
from tidewell.registry import get_sql_definition
from tidewell.replication.jobs import approx_storage_lag
from tidewell.sources.schemas import COLLECTIONS
from tidewell.sources.tables import read_table
from tidewell.storage import scratch
from tidewell.streaming.jobs import stream_topic_dedup


def column(data_dir: str, sql: str) -> list:
    return run_sql(data_dir, sql).column(0).to_pylist()


def session_with_product_views(session_no: int, product_ids) -> dict:
    return session(
        session_no,
        pages_visited=[f"/product/{product_id:06d}" for product_id in product_ids],
    )


def test_approx_active_users_is_close_to_exact_count(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT grain, if(grain = 'all', NULL, date_trunc(grain, start_time))::DATE AS start,
                  count(DISTINCT lower(user_id)) AS users, count(*) AS documents
           FROM session_docs, unnest(['day', 'month', 'all']) grains(grain)
           WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL""",
    ).to_pylist()
    estimates = {
        row[:2]: row for row in analytics.approx_active_users(spark, data_dir).collect()
    }

    assert len(estimates) == len(exact_counts)
    for period in exact_counts:
        estimate = estimates[period["grain"], period["start"]]
        assert estimate.documents == period["documents"]
        assert estimate.approx_users == pytest.approx(period["users"], rel=0.05, abs=2)


def test_approx_storage_lag_is_within_rank_error(spark, data_dir):
    estimates = approx_storage_lag(spark, data_dir).collect()
    assert len(estimates) == 4 * len(COLLECTIONS)
    for name, per_mille, document_count, estimate in estimates:
        lags = column(
            data_dir,
            f"""SELECT (epoch_us(stored_at) - epoch_us(last_modified)) / 1e6 AS lag FROM {name}
                WHERE lag IS NOT NULL ORDER BY lag""",
        )
        min_rank = max(math.floor((per_mille - 0.5) / 1000 * document_count), 1)
        max_rank = min(
            math.ceil((per_mille + 0.5) / 1000 * document_count + 1), document_count
        )
        assert document_count == len(lags)
        assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_search_filters_are_grouped_by_parsed_value(spark, data_dir):
    def canonicalize_json(text: str) -> str:
        value = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        return json.dumps(value, sort_keys=True, default=Decimal.as_integer_ratio)

    groups = defaultdict(list)
    for row in run_sql(data_dir, "SELECT doc_id, filters FROM search_docs").to_pylist():
        text = "null" if row["filters"] is None else row["filters"]
        try:
            groups[canonicalize_json(text)].append((row["doc_id"], text))
        except json.JSONDecodeError:
            continue

    expected = [
        (min(rows)[0], len(rows), len({text for _, text in rows}), value)
        for value, rows in groups.items()
    ]
    actual = collect_sorted_rows(canonical_search_filters(spark, data_dir))
    assert [(*stats, canonicalize_json(text)) for *stats, text in actual] == sorted(
        expected
    )


def test_dedup_keeps_each_message_once_with_an_original_offset(spark, odd_dir):
    source_rows = {
        (
            row["msg_value"].decode(errors="replace"),
            row["partition_no"],
            row["msg_offset"],
        )
        for row in run_sql(
            odd_dir, "FROM topic_messages WHERE msg_value IS NOT NULL"
        ).to_pylist()
    }
    deduped_rows = collect_sorted_rows(stream_topic_dedup(spark, odd_dir))
    assert [value for value, *_ in deduped_rows] == sorted(
        {value for value, *_ in source_rows}
    )
    assert set(deduped_rows) <= source_rows


def test_schema_inference_preserves_numeric_snapshot_values(spark, sample_dir):
    inferred_df = character_snapshot_inferred(spark, sample_dir)
    numeric_types = {
        name: dtype for name, dtype in inferred_df.dtypes if dtype != "string"
    }
    query = "SELECT id, page_id AS PageID, weight AS Weight FROM character_rows"
    assert numeric_types == {"id": "int", "PageID": "int", "Weight": "double"}
    assert_same_rows(
        inferred_df.select(*numeric_types).toArrow(), run_sql(sample_dir, query)
    )


@pytest.mark.parametrize("short_session", [1, 6])
def test_co_views_match_sql_for_long_and_short_sessions(spark, tmp_path, short_session):
    rng = random.Random(7)
    sizes = [40, 40, 25, 12, 7, *[2, 3, 5] * 15]
    sessions = [
        session_with_product_views(i, rng.sample(range(70), size))
        for i, size in enumerate(sizes)
    ]
    sessions += [session_with_product_views(i, range(60, 90)) for i in (100, 101)]
    data_dir = write_tables(tmp_path, session_docs=sessions)

    sessions_df = read_table(spark, data_dir, "session_docs")
    result = co_views.find_co_viewed_products(sessions_df, short_session=short_session)
    expected = run_sql(data_dir, get_sql_definition(analytics.products_viewed_together))
    assert_same_rows(result.toArrow(), expected)


@pytest.mark.parametrize("short_session", [3, 256])
def test_co_views_match_sql_for_edge_cases_and_ties(
    wide_spark, tmp_path, monkeypatch, short_session
):
    # These unusual product IDs are synthetic test data.
    tied_pages = [
        f"/product/{name}" for name in ("😀", "\uffee", "é", "B", "a", "10", "9", " ")
    ]
    sessions = [
        *[session(1, pages_visited=tied_pages)] * 2,
        session(2, pages_visited=tied_pages),
        session(
            3,
            pages_visited=[
                None,
                "/product/",
                "/PRODUCT/A",
                "/product/a",
                *tied_pages[:2],
            ],
        ),
        session(4, pages_visited=tied_pages[2:], session_id=None),
        session(5, pages_visited=tied_pages[3:], last_modified=None),
        session(5, pages_visited=None, session_id=uuid(5).upper()),
        session(6, pages_visited=[]),
        session(7, pages_visited=["/product/a"]),
        session(8, pages_visited=["/product/alone"]),
    ]
    data_dir = write_tables(tmp_path, session_docs=sessions)
    monkeypatch.setattr(co_views, "PAIRS_PER_TASK", 2)

    sessions_df = read_table(wide_spark, data_dir, "session_docs")
    result = co_views.find_co_viewed_products(sessions_df, short_session=short_session)
    expected = run_sql(data_dir, get_sql_definition(analytics.products_viewed_together))
    assert_same_rows(result.toArrow(), expected)


def test_co_views_handle_crawler_session_with_billions_of_pairs(spark):
    sessions_df = raw_table(
        spark,
        "session_docs",
        session_with_product_views(1, range(60_000)),
        session_with_product_views(2, [9, 59_999]),
    )
    result = (
        co_views.find_co_viewed_products(sessions_df, limit=2).toArrow().to_pandas()
    )

    assert len(result) == 2 * 60_000
    co_viewed = result[result.product_id == "059999"].sort_values("rank_no")
    assert list(co_viewed.other_product_id) == ["000009", "000000"]
    assert list(co_viewed.shared_sessions) == [2, 1]


def test_scratch_row_count_scales_linearly_with_session_length(
    spark, tmp_path, monkeypatch
):
    def count_scratch_rows(length: int) -> int:
        rng = random.Random(7)
        folder = tmp_path / str(length)
        monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(folder))
        sessions = [
            session_with_product_views(i, rng.sample(range(2 * length), length))
            for i in range(20)
        ]
        co_views.find_co_viewed_products(
            raw_table(spark, "session_docs", *sessions)
        ).count()
        return sum(
            pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
        )

    assert count_scratch_rows(1000) < 2.2 * count_scratch_rows(500)
