"""Generate seeded input tables with a high rate of edge cases. All data, including corrupt records, is synthetic.

Values are sampled from small pools, so ties and duplicates are frequent. Keys are skewed: one order, one payer and
one product each account for about a third of the rows. Timestamps cluster at the exact boundaries the jobs check.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from tests.support.rows import order, payer, unit, utc, write_tables

_IDS = (
    ["HOT"] * 90
    + [None, "", " O1", "o1", "é" * 50, "🎁" * 51] * 2
    + [f"O{n}" for n in range(190)]
)
_STATUSES = (
    ["COMPLETED"] * 9
    + ["CREATED", "CANCELLED", "REFUNDED"] * 2
    + [None, "", "completed", "ON/HOLD=1", "7"]
)
_AMOUNTS = ["10", "10.00", " 10.004 ", "1e1"] * 3 + [
    "0.005",
    "-0.004",
    "-2.505",
    "33.33",
    "NaN",
    "1,5",
    "",
    None,
]
_CURRENCIES = ["USD"] * 8 + ["EUR", "usd", "", "store credit", None]
_PRODUCTS = ["Kettle"] * 5 + [
    "Mug",
    "Tea",
    "Ｚ",
    "🎁",
    "kettle",
    'A "b"\n\\c',
    "",
    None,
]
_CATEGORIES = ["Home"] * 5 + ["Food", "home", "", "c" * 101, None]
_METHODS = ["Card", "Card", "Wire", "", "m" * 51, None]
_PAYERS = ["BIG"] * 16 + [None, ""] + [f"P{n}" for n in range(14)]
_EMAILS = [
    None,
    "",
    " ",
    "a@example.test",
    " A@EXAMPLE.test",
    "É@example.test",
    "é@example.test",
    "e" * 256,
]
_COUNTRIES = ["US"] * 6 + ["DE", "us", "", "United States", None]
# The second timestamp falls in the ambiguous DST hour in Los Angeles; the third is just before a month boundary.
_START_TIMES = [
    utc(2024, 3, 1),
    utc(2024, 11, 3, 8, 30),
    utc(2024, 11, 30, 23, 50),
    utc(2024, 12, 2),
    utc(2025, 1, 1),
]
_EXTREME_TIMESTAMPS = [
    "1969-12-31T23:59:59.5Z",
    "1582-10-10T12:00:00Z",
    "0001-02-01",
    "9999-12-31T00:00:00Z",
]
_BOUNDARY_SECONDS = [0, 0, 600, 1800, 3600, 86_400, 604_800]
_UPLOAD_TIMES = [
    utc(2024, 3, 2),
    utc(2024, 6, 30, 23, 59, 59, 999_999),
    utc(2024, 7, 1),
    utc(2024, 12, 1),
]
_HTTP_STATUSES = [200] * 5 + [201, 299, 199, 300, 429, 500, None]
_TYPE_MISMATCHES = [
    {"id": 12},
    {"id": True},
    {"status": ["COMPLETED"]},
    {"payer": "guest"},
    {"payer": {"name": "Ada"}},
    {"purchase_units": {}},
    {"purchase_units": [3]},
    {"purchase_units": [unit(quantity=1.5)]},
    {"purchase_units": [unit(quantity="2")]},
    {"purchase_units": [unit(value=12.345)]},
    {"channel": {"tags": [["web"], None]}},
]


class _RandomDataGenerator(random.Random):
    def instant(self) -> datetime:
        if self.random() < 0.4:
            return utc(2024, 3, 1) + timedelta(days=self.randrange(45))
        offset = timedelta(
            seconds=self.choice(_BOUNDARY_SECONDS),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )
        return self.choice(_START_TIMES) + offset

    def time_text(self) -> str | None:
        if self.random() < 0.08:
            return self.choice(
                [None, "", "soon", "2024", "2024-02-30T00:00:00Z", *_EXTREME_TIMESTAMPS]
            )
        utc_time = self.instant()
        offset_time = utc_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
        return self.choice(
            [
                utc_time.isoformat(),
                offset_time.isoformat(),
                f" {utc_time.replace(tzinfo=None)} ",
            ]
        )

    def unit(self) -> dict | None:
        pools = (
            _AMOUNTS,
            _CURRENCIES,
            _PRODUCTS,
            _CATEGORIES,
            _METHODS,
            [1, 1, 2, -1, None],
            _AMOUNTS,
        )
        record = unit(*map(self.choice, pools))
        return self.choice([record] * 18 + [None, record | {"amount": None}])

    def payer(self) -> dict | None:
        payer_id = self.choice(_PAYERS)
        email = (
            self.choice(_EMAILS) if self.random() < 0.05 else f"{payer_id}@example.test"
        )
        record = payer(
            payer_id,
            email,
            self.choice(_COUNTRIES),
            *self.choices(["Zoë", "", None], k=2),
        )
        return self.choice(
            [record] * 18 + [None, record | {"name": None, "address": None}]
        )

    def order(self) -> dict:
        units = [self.unit() for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2, 3, 9]))]
        nested_fields = {
            "purchase_units": units or self.choice([[], None]),
            "payer": self.payer(),
        }
        return order(
            self.choice(_IDS),
            self.choice(_STATUSES),
            self.time_text(),
            self.time_text(),
            **nested_fields,
        )

    def thinned(self, fields: dict) -> dict:
        return {key: value for key, value in fields.items() if self.random() < 0.9}

    def damaged(self, value) -> str:
        text = json.dumps(
            value, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        return self.choice(
            [text] * 14
            + ["", " ", text[:-1], text + " x", "<html>", "null", "[]", '"text"']
        )

    def file_content(self) -> str:
        records = [self.thinned(self.order()) for _ in range(self.randrange(1, 9))]
        malformed = [
            self.order() | self.choice(_TYPE_MISMATCHES),
            self.choice([None, 3, "retry", [], json.dumps(order())]),
        ]
        return self.damaged(
            self.choice([records, records + malformed, malformed + records, records[0]])
        )

    def listing_path(self) -> str:
        directory = self.choice(
            ["", "daily_revenue/", "silver/order_status=X/", "a/country_summary/"]
        )
        part_name = f"part-0000{self.randrange(4)}-{self.choice('0aA') * 36}.c000"
        return (
            directory
            + self.choice([part_name, part_name, "orders"])
            + self.choice([".parquet"] * 3 + [".json", ".JSON"])
        )


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Generate edge-case data for every input table and write it to `output_dir`."""
    rng = _RandomDataGenerator(seed)
    orders = [rng.order() for _ in range(700)]
    orders += rng.choices(orders, k=60) + [orders[0]] * 40
    doc_numbers = rng.sample(range(10_000), len(orders))
    batch_ids = ["", "007", "a b/c", *[f"run-{n}" for n in range(40)]]
    requested_ids = [order_id for order_id in _IDS if order_id is not None]
    responses = [
        {
            "response_no": response_no,
            "order_id": rng.choice(requested_ids),
            "fetched_at": rng.instant(),
            "http_status": rng.choice(_HTTP_STATUSES),
            "body": rng.choice([rng.damaged(rng.thinned(rng.order()))] * 9 + [None]),
        }
        for response_no in range(400)
    ]
    listing_entries = {
        (
            rng.choice([1] * 9 + list(range(20))),
            rng.choice(["bronze", "silver", "gold", "tin"]),
            rng.listing_path(),
        )
        for _ in range(300)
    }
    receipt_amounts = [
        "$10 USD",
        "$1e1 USD",
        "$10.00 EUR",
        "$9 USD",
        "$10  USD",
        "10 USD",
        "$x USD",
        "$10 ",
        None,
    ]
    return write_tables(
        output_dir,
        bronze_orders=[
            {
                "doc_no": doc_no,
                "batch_id": rng.choice(batch_ids),
                "ingested_at": rng.choice(_UPLOAD_TIMES),
                **fields,
            }
            for doc_no, fields in zip(doc_numbers, orders)
        ],
        bronze_files=[
            {
                "upload_no": upload_no,
                "path": rng.choice(
                    ["hot.json", "x.JSON", "x.json.tmp", *[f"a/{upload_no}.json"] * 6]
                ),
                "uploaded_at": rng.choice(_UPLOAD_TIMES),
                "content": rng.file_content(),
            }
            for upload_no in range(120)
        ],
        saved_orders=[
            {"order_id": rng.choice(_IDS), "amount": rng.choice(receipt_amounts)}
            for _ in range(300)
        ],
        api_responses=responses + rng.choices(responses, k=60),
        order_requests=[
            {
                "request_no": request_no,
                "amount": rng.choice(_AMOUNTS),
                "currency": rng.choice(_CURRENCIES),
                "description": rng.choice(_PRODUCTS),
                "http_status": rng.choice(_HTTP_STATUSES),
                "reply": rng.damaged(
                    rng.thinned(
                        {"id": rng.choice(_IDS), "status": rng.choice(_STATUSES)}
                    )
                ),
            }
            for request_no in range(120)
        ],
        lake_listings=[
            {
                "listing_id": listing_id,
                "layer": layer,
                "path": path,
                "is_directory": rng.random() < 0.1,
                "content_length": rng.choice([0, 5, 70]),
                "modified_at": rng.choice(_UPLOAD_TIMES),
            }
            for listing_id, layer, path in sorted(listing_entries)
        ],
        product_catalog=[
            {
                "product_name": name,
                "category": "Home",
                "min_price": min_price,
                "max_price": 10,
            }
            for name, min_price in [("Kettle", 10), ("Mug", 0), ("Unsold", 1)]
        ],
        exchange_rates=[
            {
                "rate_no": rate_no,
                "rate_date": rng.choice(
                    [
                        None,
                        *(
                            start.date() + timedelta(days)
                            for start in _START_TIMES
                            for days in (1, 7)
                        ),
                    ]
                ),
                "currency": rng.choice(["EUR", "EUR", "USD", "usd", "", None]),
                "usd_rate": rng.choice(
                    [None, *map(Decimal, ["0", "-1", "0.5", "1.000005", "0.333333"])]
                ),
            }
            for rate_no in range(150)
        ],
    )
