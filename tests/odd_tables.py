"""Generate small raw tables that cover the edge cases their schemas allow.

All content, including the corrupted JSON, CSV and bytes, is synthetic test data. Values are drawn
from low-cardinality pools, so ties, hot keys and exact boundary values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import at, uuid
from tidewell.dumps.documents import EXPORTED_COLLECTIONS
from tidewell.sources.schemas import CHARACTER, CHARACTER_FIELDS, NATIVE_NAMES

# Run timestamps, reporting period ends, and an hour in New York's DST gap.
TIMESTAMPS = list(
    map(at, ["01-01", "02-22", "03-01", "03-09 02:00", "03-17", "03-20", "04-01"])
)
TIME_DELTAS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 5, 15, 30, 60, 24 * 60, 7 * 24 * 60)
]
PLAIN_TEXTS = ["", " ", "a,b", 'say "hi"', "back\\slash\\"]
TEXTS = [*PLAIN_TEXTS, "two\nlines", "cr\r\nlf\r", " pad ", "ünï😀", "#\t\0"]
PRICES = [
    0.0,
    1.005,
    2.5,
    2.5,
    10.0,
    -3.0,
    99999999.99,
    99999999.995,
    float("nan"),
    float("inf"),
]
INVALID_JSON = ['{"ip": "a"', '{"ip": "a"} x', '{"ip": "a"}{}', "1,2"]
BROKEN_JSON = ["", " ", "null", "[]", '"text"', "{}", *INVALID_JSON]
NUMBERS = [*"7|+7|-0|007|1.5|1e3| 7|7 |NaN|1f|3000000000".split("|"), "9" * 20, ""]


class EdgeCaseTableGenerator:
    """Seeded random generator of edge-case rows."""

    def __init__(self, seed: int, num_rows: int = 240):
        self.random = random.Random(seed)
        self.rows = num_rows
        self.makers = {
            "session_docs": self.session,
            "price_docs": self.price,
            "event_docs": self.event,
            "ticket_docs": self.ticket,
            "recommendation_docs": self.recommendation,
            "review_docs": self.review,
            "search_docs": self.search,
        }

    def build(self) -> dict[str, list[dict]]:
        """Generate rows for every raw table, keyed by table name."""
        row_ids = range(1, self.rows + 1)
        characters = [self.character(row_id) for row_id in range(-2, self.rows // 3)]
        return {
            **{
                name: [self.document(name, row_id) for row_id in row_ids]
                for name in self.makers
            },
            "dump_lines": [self.dump_line(row_id) for row_id in row_ids],
            "character_rows": characters + self.random.choices(characters, k=20),
            "character_lines": [self.csv_line(row_id) for row_id in row_ids],
            "topic_messages": [self.message(row_id) for row_id in row_ids],
        }

    def pick(self, *values):
        """Return a random choice from `values`, or occasionally None."""
        return None if self.random.random() < 0.04 else self.random.choice(values)

    def some(self, factory, max_size: int = 5):
        return self.pick([factory() for _ in range(self.random.randint(0, max_size))])

    def id(self, pool_size: int):
        """Return a lowercase, uppercase, malformed or null UUID; a third of draws use a hot key."""
        text = uuid(
            0 if self.random.random() < 1 / 3 else self.random.randrange(pool_size)
        )
        malformed = self.random.choice(["", "None", text + "\n", " " + text, text[:-1]])
        return self.pick(*[text] * 14, *[text.upper()] * 5, malformed)

    def near(self, base_time: datetime) -> datetime:
        jitter = timedelta(
            microseconds=self.random.choice([0, 0, 0, 0, 1, -1, 250_000])
        )
        return (
            base_time
            + self.random.choice([1, 1, -1]) * self.random.choice(TIME_DELTAS)
            + jitter
        )

    def time(self, base_time: datetime):
        return self.pick(*[self.near(base_time)] * 40, datetime(1969, 12, 31, 23, 45))

    def json_text(self, **fields):
        sampled_fields = [item for item in fields.items() if self.random.random() < 0.9]
        self.random.shuffle(sampled_fields)
        json_options = {
            "indent": self.pick(None, 1),
            "ensure_ascii": self.pick(True, False),
        }
        text = json.dumps(dict(sampled_fields), **json_options)
        return self.pick(*[text] * 6, self.random.choice(BROKEN_JSON))

    def document(self, collection: str, doc_id: int) -> dict:
        base_time = self.random.choice(TIMESTAMPS)
        return {
            "doc_id": doc_id,
            **self.makers[collection](base_time),
            "last_modified": self.time(base_time),
            "stored_at": self.near(base_time),
        }

    def session(self, base_time: datetime) -> dict:
        def generate_page():
            product_page = f"/product/{self.id(14)}"
            other_pages = ("/", "/Cart", "/checkout", "", "/product/")
            return self.pick(*other_pages, *[product_page] * 5, product_page.upper())

        actions = ("view", "VIEW", "add_to_cart", "checkout", "Purchase", " view")
        return {
            "session_id": self.id(400),
            "user_id": self.id(5),
            "start_time": self.time(base_time),
            "end_time": self.time(base_time + timedelta(minutes=30)),
            "pages_visited": self.some(generate_page, 7),
            "device": self.pick(*TEXTS),
            "actions": self.some(lambda: self.pick(*actions), 12),
        }

    def price(self, base_time: datetime) -> dict:
        def generate_price_change():
            date = self.time(self.random.choice(TIMESTAMPS))
            return self.pick(
                {"price_date": date, "price": self.pick(*PRICES[:6] * 4, *PRICES)}
            )

        return {
            "product_id": self.id(40),
            "price_changes": self.some(generate_price_change, 7),
            "current_price": self.pick(*PRICES),
            "currency": self.pick("USD", "USD", "eur", "€€€", "USD ", ""),
        }

    def event(self, base_time: datetime) -> dict:
        event_types = [*["login", "purchase"] * 3, "view", "Login", "x" * 50, "x" * 51]
        ip = self.pick("a", "a", "a", "b", "", 7)
        location = self.pick("XÄ", ["X"])
        return {
            "event_id": self.id(100),
            "event_time": self.time(base_time),
            "event_type": self.pick(*event_types),
            "details": self.json_text(ip=ip, location=location),
        }

    def ticket(self, base_time: datetime) -> dict:
        return {
            "ticket_id": self.id(90),
            "user_id": self.id(5),
            "status": self.pick(
                "open", "pending", "closed", "closed", "Open", "é" * 20, "x" * 21
            ),
            "issue_type": self.pick("billing", "billing", "technical", ""),
            "messages": self.some(
                lambda: self.pick("Refund my fee", "screen crash", *TEXTS)
            ),
            "created_at": self.time(base_time),
            "updated_at": self.time(base_time),
        }

    def recommendation(self, base_time: datetime) -> dict:
        return {
            "user_id": self.id(7),
            "recommended_products": self.some(lambda: self.id(50)),
            "last_updated": self.time(base_time),
        }

    def review(self, base_time: datetime) -> dict:
        return {
            "review_id": self.id(200),
            "user_id": self.id(90),
            "product_id": self.id(45),
            "review_text": self.pick(
                "é" * self.random.randint(28, 90), self.random.choice(TEXTS)
            ),
            "rating": self.pick(0, 1, 2, 3, 4, 5, 5, 6),
            "moderation_status": self.pick(
                "approved", "approved", "rejected", "pending", "x" * 21
            ),
            "flags": self.some(lambda: self.pick("spam", "SPAM", "fake", ""), 3),
            "submitted_at": self.time(base_time),
        }

    def search(self, base_time: datetime) -> dict:
        price_bounds = (-0.0, 0, 2.5, 10, 1e8, -5, "10", True)
        return {
            "query_id": self.id(400),
            "user_id": self.id(3),
            "query_text": self.pick(
                "Red  Lamp", "red\tlamp\n", "red lamp", "😀", "￮", *TEXTS
            ),
            "searched_at": self.time(base_time),
            "filters": self.json_text(
                category=self.pick("bücher", "bücher", 1),
                price_min=self.pick(*price_bounds),
                price_max=self.pick(*price_bounds),
            ),
            "results_count": self.pick(0, 0, 3, 2**31 - 1, -1),
        }

    def exported(self, value):
        """Convert a value to the export format, occasionally corrupting it."""
        if isinstance(value, datetime):
            invalid_dates = [
                "2025-02-30T00:00:00Z",
                "2025-01-01T24:00:00Z",
                "2025-01-01",
                5,
            ]
            return {
                "$date": self.random.choice(
                    [*[value.isoformat() + "Z"] * 120, *invalid_dates]
                )
            }
        if isinstance(value, float):
            return self.random.choice(
                [*[2.5, 3, 1e22, " 1.5e1 "] * 8, "12,5", "NaN", True]
            )
        if isinstance(value, list):
            return [self.exported(element) for element in value]
        if isinstance(value, dict):
            sampled_keys = [key for key in value if self.random.random() < 0.98]
            return {
                NATIVE_NAMES.get(key, key): self.exported(value[key])
                for key in sampled_keys
            }
        return self.random.choice([*[value] * 60, 1])

    def dump_line(self, line_id: int) -> dict:
        oversampled = ["UserSessions", "ProductPriceHistory"]
        collection = self.random.choice([*EXPORTED_COLLECTIONS, *oversampled * 3])
        text = json.dumps(
            self.exported(self.document(EXPORTED_COLLECTIONS[collection], line_id))
        )
        return {
            "line_id": line_id,
            "collection_name": self.random.choice([*[collection] * 20, "Other/Kind"]),
            "line_text": self.random.choice(
                [*[text] * 8, self.random.choice(BROKEN_JSON)]
            ),
        }

    def character(self, character_id: int) -> dict:
        def generate_name(pool_size: int) -> str:
            return self.random.choice(["T{}", " T{} ", ""]).format(
                self.random.randrange(pool_size)
            )

        def generate_names(pool_size: int):
            names = self.some(lambda: generate_name(pool_size), 4)
            return None if names is None else ",".join(names)

        return {
            **{column: self.pick(*TEXTS) for column in CHARACTER},
            "id": character_id,
            "page_id": self.pick(7, -(2**63)),
            "teams": generate_names(60),
            "weight": self.pick(1e-7, 1e21, float("-inf"), *PRICES),
            "creators": generate_names(3),
        }

    def fields(self) -> list[str]:
        fields = self.random.choices(TEXTS, k=len(CHARACTER))
        fields[0] = self.random.choice(
            [*[str(self.random.randrange(self.rows))] * 50, *NUMBERS]
        )
        fields[1], fields[9] = self.random.choices([*["7"] * 20, *NUMBERS], k=2)
        return fields

    def csv_line(self, line_id: int) -> dict:
        def quote_field(field: str) -> str:
            needs_quotes = "," in field or '"' in field or self.random.random() < 0.2
            return '"' + field.replace('"', '""') + '"' if needs_quotes else field

        text = ",".join(map(quote_field, self.fields()))
        truncated = text[: self.random.randrange(len(text))]
        malformed_lines = [truncated, truncated, text + ",", "", "  ", "\t"]
        return {
            "line_id": line_id,
            "file_name": f"part {line_id // 8}.csv",
            "line_no": line_id % 8 + 1,
            "line_text": self.random.choice([*[text] * 12, *malformed_lines]),
        }

    def message(self, row_id: int) -> dict:
        fields = zip(CHARACTER_FIELDS, self.fields(), strict=True)
        text = self.json_text(
            **{name: self.pick(*[field] * 20, 1) for name, field in fields}
        )
        replacement = self.random.choice(
            ["ü".encode(), b"\xff", b"\xe2\x82", b"\xed\xa0\x80"]
        )
        line_ending = self.random.choice([b"", b"", b"\r", b"\n"])
        payload = (
            None
            if text is None
            else text.encode().replace("ü".encode(), replacement) + line_ending
        )
        return {
            "msg_offset": row_id + row_id // 7,
            "partition_no": self.random.choice([0, 0, 0, 0, 1, 5]),
            "topic": "characters",
            "msg_value": payload,
            "sent_at": self.near(self.random.choice(TIMESTAMPS)),
        }
