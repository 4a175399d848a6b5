"""Generate small edge-case input tables. All data is synthetic, including the corrupt pages.

Values are sampled from short lists, so ties, duplicates and nulls are common. The data is skewed,
with a third of the rows on one merchant. Timestamps cluster around a month boundary and daylight
saving time (DST) transitions.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.building import body, write_data_dir, page, utc, parse_naive_datetime

MERCHANT_IDS = [None, "", "007", "7", "M1", "m1 ", "～", "\U0001f600"]
MERCHANT_IDS += [f"m{n}" for n in range(14)]
NAMES = [None, "", " ", "Acme", "ACME", " acme  ", "Acne", "Acme Ltd", "Café", "Café"]
NAMES += [
    "Cafe",
    "x" * 900 + "a",
    "x" * 900 + "b",
    "\U0001f600 shop",
    "商 shop",
    "a",
    "b",
]
CATEGORIES = [None, "", "retail", "retail", "Retail", "food "]
KYC_STATUSES = [None, "VERIFIED", "VERIFIED", "PENDING", "REJECTED"]
STATUSES = [
    None,
    "",
    " success",
    "PENDING",
    "PENDING",
    "FAILED",
    "FAILED",
    *["SUCCESS"] * 7,
]
AMOUNTS = [
    None,
    0.0,
    -3.5,
    0.004,
    0.125,
    0.01,
    5.0,
    5.0,
    12.5,
    12.5,
    20.0,
    99.99,
    25_000.0,
    1e12,
]
AMOUNT_TEXTS = [None, "12.5", "12.50", " 12.50 ", "+1250e-2", "-4", "0"]
AMOUNT_TEXTS += [".5", "5.", "1.005", "1e13"]
BAD_AMOUNT_TEXTS = [
    "",
    "12,50",
    "12f",
    "9e999",
    "NaN",
    "Infinity",
    "0x10",
    "12\n",
    "1e",
]
BASE_TIMESTAMPS = [
    "2024-01-31 23:50",
    "2024-03-10 02:10",
    "2024-03-10 05:20",
    "2024-11-03 03:40",
]
GAP_SECONDS = [
    0,
    0,
    1e-6,
    60,
    300,
    300.000001,
    1800,
    1800.000001,
    86_400,
    86_400.000001,
    7 * 86_400,
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "10:00:00",
    "2024-02-30",
    1704103200,
    "1970-01-01",
    "1969-12-31",
]
EXTRA_FIELDS = [
    {},
    {"device": None, "tags": None},
    {"device": {}, "tags": [], "rail": {"name": "instant", "fee": {"cents": 5}}},
    {
        "device": "unknown",
        "note": 5,
        "rail": {"name": "instant", "fee": {"cents": "free"}},
    },
    {
        "device": {"kind": "phone", "geo": {"country": "XA", "zone": 3}},
        "tags": ["a", None, "a"],
    },
    {
        "device": {"geo": {"zone": 2.5}},
        "risk": {"score": 15.0},
        "rail": {"fee": {"cents": 2.5}},
    },
    {"device": {"geo": {"zone": "4"}}, "risk": {"score": "high"}},
    {"risk": {"score": 7}, "note": 'a "quote",\na break and 商'},
    {"Status": "shadow", "poll_no": "theirs", "odd `key` 'a\"b": True, "dotted.key": 1},
    {"a": {"b": {"c": {"d": {"e": {"f": {"g": 10**25}}}}}}},
]
LAST_PAGES = ['{"data": []}', '{"data": null}', '{"data": {"id": 1}}', "{}"]
LAST_PAGE_FLAGS = [
    {"hasNextPage": False},
    {"hasNextPage": "true"},
    {"hasNextPage": 1},
    {},
    None,
]
MALFORMED_PAGES = [
    "<html>502</html>",
    '{"data": [{"id"',
    "[]",
    "null",
    "",
    '{"data": [{}]} and more',
]
FAILED_REQUESTS = [[]] * 20 + [[(503, None)] * 3, [(0, None)] * 4]
FAILED_REQUESTS += [[(429, 2)], [(429, None)], [(404, 1)]]


def write(data_dir: Path, seed: int = 1) -> str:
    return write_data_dir(data_dir, **generate_tables(seed))


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _RandomDataGenerator(seed)
    facts = gen.with_repeats([gen.fact() for _ in range(700)])
    facts += [
        facts[0] | {"txn_amount": 3_000.0, "status": "SUCCESS", "merchant_id": "m0"}
    ] * 60
    facts += [
        gen.fact() | {"merchant_id": "m13", "txn_amount": x}
        for x in (math.nan, math.inf)
    ]
    payins = gen.with_repeats([gen.payin() for _ in range(500)])
    burst = {
        "merchant_id": "m2",
        "status": "FAILED",
        "created_on": utc("2024-06-30 23:59"),
    }
    payins += [gen.payin() | burst for _ in range(6)]
    payins += [
        gen.payin() | {"id": f"r{n + 1}", "retry_of": f"r{n}"} for n in range(20)
    ]
    loaded_once = {"id": "once", "merchant_id": "m1", "status": None}
    facts.append(
        loaded_once
        | {
            "txn_amount": 5.0,
            "txn_type": "PAYIN",
            "ts": parse_naive_datetime("2024-02-02"),
        }
    )
    payins += [
        loaded_once | dict(txn_amount="5.", created_on=utc("2024-02-02"), batch_no=1)
    ] * 2
    accounts = gen.with_repeats([gen.account() for _ in range(40)])
    accounts += [
        gen.account()
        | dict(merchant_id=f"c{holder * 7 % 31}", bank_code="C", account_no=str(n))
        for n in range(30)
        for holder in (n, n + 1)
    ]
    return {
        "feed_pages": gen.pages(),
        "etl_watermark": [
            {"source_name": "payin", "last_processed_ts": utc("2024-01-01 00:05")},
            {"source_name": "merchant", "last_processed_ts": None},
            {"source_name": "Payout", "last_processed_ts": utc("2030-01-01")},
        ],
        "bronze_payins": payins,
        "bronze_payouts": gen.with_repeats([gen.payout() for _ in range(300)]),
        "bronze_merchants": gen.with_repeats([gen.merchant() for _ in range(70)]),
        "bronze_accounts": accounts,
        "fact_transactions": facts,
    }


class _RandomDataGenerator(random.Random):
    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10)

    def one_of(self, prefix: str, cardinality: int) -> str | None:
        return (
            None if self.random() < 0.05 else f"{prefix}{self.randrange(cardinality)}"
        )

    def merchant_id(self) -> str | None:
        return "m0" if self.random() < 1 / 3 else self.choice(MERCHANT_IDS)

    def time(self) -> datetime:
        offset = timedelta(seconds=self.choice(GAP_SECONDS) + self.choice(GAP_SECONDS))
        return datetime.fromisoformat(self.choice(BASE_TIMESTAMPS)) + offset

    def loaded(self) -> dict:
        """Generate ``created_on`` and ``batch_no`` for a bronze row.

        About half the rows overlap the fact table's time range. The rest are shifted forward
        in proportion to the batch number.
        """
        batch_no = self.choice([1, 2, 5])
        offset = timedelta(days=self.choice([0, 100 * batch_no]))
        return {
            "created_on": self.time().replace(tzinfo=UTC) + offset,
            "batch_no": batch_no,
        }

    def fact(self) -> dict:
        return {
            "id": self.one_of("t", 200),
            "merchant_id": self.choice([self.merchant_id()] * 30 + ["unknown"]),
            "txn_amount": self.choice(AMOUNTS),
            "status": self.choice(STATUSES),
            "txn_type": self.choice(["PAYIN"] * 12 + ["PAYOUT"] * 8 + ["FEE"]),
            "ts": self.time(),
        }

    def transaction(self) -> dict:
        row = self.loaded()
        allow_invalid = row["batch_no"] == 5 or row["created_on"] < utc("2024-11-01")
        is_invalid = allow_invalid and self.random() < 0.1
        return row | {
            "id": self.one_of("t", 260),
            "merchant_id": self.merchant_id(),
            "txn_amount": self.choice(BAD_AMOUNT_TEXTS if is_invalid else AMOUNT_TEXTS),
            "status": self.choice(STATUSES),
        }

    def payin(self) -> dict:
        return self.transaction() | {
            "payer_id": self.one_of("p", 2),
            "pay_method": self.choice([None, "card", " CARD", "wallet"]),
            "retry_of": self.choice([None, self.one_of("t", 280)]),
            "tags": self.choice([None, [], [None], ["a"], ["a", "a", None, "B"]]),
        }

    def payout(self) -> dict:
        return self.transaction() | {
            "account_id": self.one_of("a", 45),
            "refund_of": self.choice(
                [None, self.one_of("t", 270), self.one_of("t", 30)]
            ),
        }

    def profile(self) -> dict:
        return {
            "id": self.choice([self.merchant_id()] * 10 + ["idle"]),
            "name": self.choice(NAMES),
            "category": self.choice(CATEGORIES),
            "kyc_status": self.choice(KYC_STATUSES),
        }

    def merchant(self) -> dict:
        return self.profile() | self.loaded()

    def account(self) -> dict:
        return self.loaded() | {
            "id": self.one_of("a", 40),
            "merchant_id": self.merchant_id(),
            "bank_code": self.choice([None, "A", "B"]),
            "account_no": self.choice([None, "1", "01", *map(str, range(2, 15))]),
        }

    def record(self, feed: str, poll_no: int) -> dict:
        event_time = utc("2024-01-01") + timedelta(
            minutes=5 * self.randrange(poll_no * 3 + 1)
        )
        formatted_times = [
            event_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
            event_time.strftime("%Y-%m-%d %H:%M:%S.000000999"),
            event_time.strftime("%Y-%m-%dT%H:%M"),
            event_time.astimezone(
                timezone(timedelta(hours=-9, minutes=-30))
            ).isoformat(),
        ]
        created_on = {
            "created_on": self.choice([*formatted_times, self.choice(BAD_TIMES)])
        }
        if feed == "merchant":
            return self.profile() | created_on
        return {
            "id": self.choice([self.one_of("t", 30), self.one_of("t", 300), 7, "7"]),
            "merchant_id": self.choice([self.merchant_id(), self.merchant_id(), 7]),
            "txn_amount": self.choice([*AMOUNT_TEXTS, 3, 4.25]),
            "status": self.choice(STATUSES),
            **created_on,
            **self.choice(EXTRA_FIELDS[: 3 * poll_no + 2]),
        }

    def scan(self, feed: str, poll_no: int) -> list[str]:
        def make_records() -> list:
            return self.with_repeats([self.record(feed, poll_no) for _ in range(10)])

        flagged_body = json.dumps(
            {"data": make_records(), "meta": self.choice(LAST_PAGE_FLAGS)}
        )
        last_body = self.choice([flagged_body, self.choice(LAST_PAGES)])
        bodies = [body([*make_records(), None, 3, "text", {}], True), last_body]
        return (bodies + [self.choice(MALFORMED_PAGES), body(make_records(), True)])[
            : self.randint(1, 4)
        ]

    def pages(self) -> list[dict]:
        """Generate feed pages with injected data quality issues.

        Poll 2 has a page without ``created_on``, poll 3 has a future date, and poll 6 has an
        invalid amount.
        """
        pages = [
            page(
                feed,
                text,
                poll_no,
                2 * position,
                endpoint_id,
                self.choice(FAILED_REQUESTS),
            )
            for poll_no in (1, 2, 3, 6)
            for feed in ("payin", "payout", "merchant", "account", "unknown")
            for endpoint_id in (1, 2)
            for position, text in enumerate(self.scan(feed, poll_no), start=1)
        ]
        bad_amount_record = {
            "id": "t1",
            "txn_amount": "12f",
            "created_on": "2024-02-01",
        }
        pages.append(
            page("payout", body([{"created": "2024-02-01"}]), 2, endpoint_id=3)
        )
        pages.append(page("payout", body([bad_amount_record]), 6, endpoint_id=3))
        self.shuffle(pages)
        future_record = {"id": "a1", "created_on": "2052-03-09"}
        return [*pages, page("account", body([future_record]), 3, endpoint_id=3)]
