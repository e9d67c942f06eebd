"""Boundary tests for reports, using small synthetic inputs and hand-computed results."""

import json
import math
from datetime import date

import pytest

from tests.builders import price, session, ticket
from tests.support import at, collect_sorted_rows, uuid, write_tables
from tidewell.registry import all_jobs


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows."""
    return lambda job, **tables: collect_sorted_rows(
        all_jobs()[job](spark, write_tables(tmp_path, **tables))
    )


def day(text: str) -> date:
    return at(text).date()


def test_funnel_requires_stages_in_order(report):
    action_sequences = [
        ["VIEW", "scroll", "add_to_cart", None, "checkout", "purchase"],
        ["add_to_cart", "view", "checkout", "purchase"],
        ["view", "checkout", "add_to_cart", "purchase"],
        [" view", "add_to_cart"],
        None,
    ]
    sessions = [
        session(i, actions=actions) for i, actions in enumerate(action_sequences)
    ]
    sessions.append(session(9, start_time=None))
    assert report("action_funnel", session_docs=sessions) == [
        (day("01-01"), 5, 3, 2, 1, 1)
    ]


def test_cohort_week_ends_on_sunday_night(report):
    visits = [
        (1, "01-12 23:59:59"),
        (1, "01-13"),
        (1, "01-14"),
        (2, "01-06"),
        (2, "01-27"),
    ]
    sessions = [
        session(i, user_id=uuid(user), start_time=at(time))
        for i, (user, time) in enumerate(visits)
    ]
    assert report("cohort_retention", session_docs=sessions) == [
        (day("01-06"), 0, 2, 2, 1.0),
        (day("01-06"), 1, 1, 2, 0.5),
        (day("01-06"), 3, 1, 2, 0.5),
    ]


def test_adjacent_sessions_do_not_overlap(report):
    intervals = [
        ("09:50", "11:10"),
        ("10:10", "10:20"),
        ("10:20", "11:05"),
        ("11:30", "11:40"),
    ]
    sessions = [
        session(i, start_time=at(f"01-01 {start}"), end_time=at(f"01-01 {end}"))
        for i, (start, end) in enumerate([*intervals, ("12:00", "12:00")])
    ]
    assert report("session_concurrency", session_docs=sessions) == [
        (at("01-01 09:00"), 1, 1, at("01-01 09:50")),
        (at("01-01 10:00"), 2, 2, at("01-01 10:10")),
        (at("01-01 11:00"), 1, 2, at("01-01 11:00")),
    ]


def test_midnight_status_change_applies_to_next_day_backlog(report):
    states = [("03-27 12:00", "open"), ("03-29", "closed"), ("03-31 23:59", "pending")]
    created_at = at("03-27 12:00")
    tickets = [
        ticket(1, time, status=state, created_at=created_at) for time, state in states
    ]
    assert report(
        "ticket_backlog_daily", ticket_docs=[*tickets, ticket(2, status="Open")]
    ) == [
        (day("03-27"), "billing", 1, 12.0),
        (day("03-28"), "billing", 1, 36.0),
        (day("03-31"), "billing", 1, 108.0),
    ]


def test_resolution_percentiles_interpolate_and_include_zero_duration(report):
    end_times = [
        at(f"01-01 {time}") for time in ("10:00:00", "10:00:10", "10:01:50", "09:59:59")
    ]
    tickets = [
        ticket(i, status="closed", updated_at=end) for i, end in enumerate(end_times)
    ]
    (row,) = report("support_resolution_percentiles", ticket_docs=[*tickets, ticket(9)])
    assert row[:3] == (day("01-01"), "billing", 3)
    assert row[3:] == pytest.approx((10, 90, 108, 110))


def test_prices_are_forward_filled_from_last_change_per_date(report):
    def make_history(*changes):
        return [{"price_date": at(time), "price": value} for time, value in changes]

    prices = [
        price(
            1,
            price_changes=make_history(
                ("03-31", 9), ("03-29", 4), ("03-31", 6), ("04-01", 1)
            ),
        ),
        price(2, price_changes=make_history(("03-30 23:59", 2), ("03-31", math.nan))),
    ]
    assert report("daily_price_level", price_docs=prices) == [
        (day("03-29"), "EUR", 1, 4.0, 0, 0),
        (day("03-30"), "EUR", 2, 3.0, 0, 0),
        (day("03-31"), "EUR", 2, 4.0, 1, 0),
    ]


def test_roster_counts_each_character_once_per_team(report):
    first = {
        "id": 1,
        "teams": "A, A ,b,",
        "universe": "u",
        "weight": 80.0,
        "creators": "Z,Y,Z",
    }
    second = {"id": 2, "teams": "A,B", "universe": "U", "weight": math.inf}
    assert report("team_rosters", character_rows=[first, first, second, {"id": 3}]) == [
        ("A", 2, 2, 80.0, "Y", 1),
        ("B", 1, 1, None, None, 0),
        ("b", 1, 1, 80.0, "Y", 1),
    ]


def test_runaway_marks_reports_only_documents_missed_due_to_clock_skew(report):
    sessions = [
        session(1, "01-10", doc_id=1),
        session(2, "06-01", doc_id=2, stored_at=at("01-11")),
        session(3, "01-12", doc_id=3),
        session(4, "01-10", doc_id=4, stored_at=at("01-12")),
        session(5, "01-11 00:30", doc_id=5),
    ]
    assert report("runaway_marks", session_docs=sessions) == [
        ("session_docs", 3, at("01-12"), at("01-11 00:30"), at("06-01"), 2)
    ]


def test_canonical_filters_distinguish_lone_surrogates_and_long_numbers(report):
    nested_array = "[" * 1200 + "]" * 1200
    long_number = "1" * 1200
    groups = [
        [r'"\ud800"', r'"\uD800"'],
        [r'"\ud801"'],
        ['"?"'],
        [r'"\u0000d800"'],
        [r'"\\ud800"'],
    ]
    groups += [
        [json.dumps("😀"), '"😀"'],
        [nested_array, f" {nested_array}"],
        [long_number, f"{long_number}.0"],
        [f"{long_number}1"],
    ]
    texts = [text for group in groups for text in group]
    searches = [{"doc_id": i, "filters": text} for i, text in enumerate(texts)]
    assert report("canonical_search_filters", search_docs=searches) == [
        (texts.index(group[0]), len(group), len(group), group[0]) for group in groups
    ]


def test_hot_pages_are_found_when_cardinality_exceeds_sketch_capacity(report):
    def make_pages(session_no: int) -> list[str]:
        return (
            ["/hot"] * 5
            + ["/warm"] * 3
            + [f"/{session_no}/{page_no}" for page_no in range(992)]
        )

    sessions = [session(i, pages_visited=make_pages(i)) for i in range(100)]
    ((page, views, total),) = report("approx_hot_pages", session_docs=sessions)
    assert (page, total) == ("/hot", 100_000) and 500 <= views <= 550
