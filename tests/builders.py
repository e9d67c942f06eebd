"""Builders for synthetic raw table rows. Each row is valid unless a test overrides a field."""

import json
from itertools import count

from tests.support import at, uuid

_ids = count(1)


def session(no: int, modified: str = "01-01", **fields) -> dict:
    """Build a one-minute session for user 1 with two page visits."""
    defaults = {
        "session_id": uuid(no),
        "user_id": uuid(1),
        "start_time": at("01-01 10:00"),
        "end_time": at("01-01 10:01"),
        "pages_visited": ["/", "/cart"],
        "device": "phone",
        "actions": ["view"],
    }
    return _document(modified, defaults | fields)


def price(no: int, modified: str = "01-01", **fields) -> dict:
    """Build a product with a single price history entry."""
    defaults = {
        "product_id": uuid(no),
        "price_changes": [{"price_date": at("01-01"), "price": 9.5}],
        "current_price": 9.5,
        "currency": "EUR",
    }
    return _document(modified, defaults | fields)


def event(no: int, time: str, kind: str = "view", ip: str = "a", **fields) -> dict:
    """Build an event whose `stored_at` equals its event time."""
    defaults = {
        "event_id": uuid(no),
        "event_time": at(time),
        "event_type": kind,
        "details": json.dumps({"ip": ip}),
    }
    return _document(time, defaults | fields)


def ticket(no: int, modified: str = "01-01", **fields) -> dict:
    """Build an open billing ticket updated one hour after creation."""
    defaults = {
        "ticket_id": uuid(no),
        "user_id": uuid(1),
        "status": "open",
        "issue_type": "billing",
        "messages": ["hello"],
        "created_at": at("01-01 10:00"),
        "updated_at": at("01-01 11:00"),
    }
    return _document(modified, defaults | fields)


def message(offset: int, value: dict | bytes | None, sent_at: str = "01-01") -> dict:
    """Build a message in partition 0 of the `characters` topic."""
    return {
        "msg_offset": offset,
        "partition_no": 0,
        "topic": "characters",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "sent_at": at(sent_at),
    }


def _document(modified: str, fields: dict) -> dict:
    return {
        "doc_id": next(_ids),
        "last_modified": at(modified),
        "stored_at": at(modified),
    } | fields
