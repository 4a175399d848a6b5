"""Test audits, reports and individual steps against hand-computed results."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest

from tests.building import body, write_data_dir, page, utc, parse_naive_datetime
from tests.comparing import sort_rows, to_sorted_rows
from tillflow.functions.times import DAY, HOUR, MINUTE
from tillflow.plans import steps
from tillflow.quality.marks import future_dated_records, lookback_coverage
from tillflow.quality.requests import feed_request_health
from tillflow.quality.tables import bronze_fact_reconciliation
from tillflow.reports.balances import payout_fifo_funding
from tillflow.reports.fees import payout_rail_fees
from tillflow.risk.payments import merchant_peak_velocity


def test_rail_fees_include_large_amounts_and_null_ids(spark, tmp_path):
    def make_payout(id, amount, fee_cents=None, status="SUCCESS"):
        rail = {"name": "wire", "fee": {"cents": fee_cents}}
        return dict(
            id=id, txn_amount=amount, status=status, created_on="2024-01-01", rail=rail
        )

    duplicates = [
        make_payout("a", "5", 10),
        make_payout("b", "1e12", 25),
        make_payout(None, "7"),
        make_payout("c", "n/a"),
    ]
    pages = [
        page(
            "payout",
            body([*duplicates, make_payout("d", "100"), make_payout(None, "0.50")]),
            poll_no=1,
        ),
        page(
            "payout",
            body([*duplicates, make_payout("d", "100", status="REVERSED")]),
            poll_no=2,
        ),
    ]
    assert to_sorted_rows(
        payout_rail_fees(spark, write_data_dir(tmp_path, feed_pages=pages))
    ) == [
        (
            date(2024, 1, 1),
            "wire",
            5,
            Decimal("1000000000012.50"),
            Decimal("0.35"),
            1,
            3,
        )
    ]


def test_strict_casts_account_for_every_row(spark, tmp_path):
    expected = [
        (" 1.5 ", 1.5, None),
        (None, None, None),
        ("", None, "empty_amount"),
        ("9e999", None, "amount_out_of_range"),
        ("12f", None, "amount_not_a_number"),
    ]
    payouts = [
        {"txn_amount": raw, "created_on": utc("2024-01-01")} for raw, _, _ in expected
    ]
    result_df = steps.strict_casts(
        spark, write_data_dir(tmp_path, bronze_payouts=payouts)
    )
    assert to_sorted_rows(
        result_df.select("raw_amount", "txn_amount", "refusal")
    ) == sort_rows(expected)


def test_watermark_defaults_to_epoch_for_txn_type_without_facts(spark, tmp_path):
    bronze = [
        {"id": day, "created_on": utc(day)} for day in ("1970-01-01", "2023-01-01")
    ]
    tables = {"bronze_payins": bronze, "bronze_payouts": bronze}
    payin_facts = [{"txn_type": "PAYIN", "ts": parse_naive_datetime("2024-01-01")}]
    payin_only_dir = write_data_dir(
        tmp_path / "one", fact_transactions=payin_facts, **tables
    )
    no_facts_dir = write_data_dir(tmp_path / "none", **tables)

    def get_backlog(data_dir: str) -> list[tuple]:
        return to_sorted_rows(
            steps.newer_than_target(spark, data_dir).select("txn_type", "id")
        )

    watermarks = [
        ("PAYIN", parse_naive_datetime("2024-01-01")),
        ("PAYOUT", parse_naive_datetime("1970-01-01")),
    ]
    assert to_sorted_rows(steps.latest_ts_or_epoch(spark, payin_only_dir)) == watermarks
    assert get_backlog(payin_only_dir) == [("PAYOUT", "2023-01-01")]
    assert get_backlog(no_facts_dir) == [
        ("PAYIN", "2023-01-01"),
        ("PAYOUT", "2023-01-01"),
    ]


def test_request_health(spark, tmp_path):
    failures_by_page = [
        [],
        [(0, None), (503, None), (429, 7)],
        [(404, None)],
        [(500, None)] * 4,
    ]
    pages = [
        page("payin", "{}", page_no=n, failed=failed)
        for n, failed in enumerate(failures_by_page)
    ]
    [result] = feed_request_health(
        spark, write_data_dir(tmp_path, feed_pages=pages)
    ).collect()
    assert result.asDict() == {
        "source_name": "payin",
        "endpoint_id": 1,
        "pages": 4,
        "failed_requests": 8,
        "unanswered": 1,
        "server_errors": 5,
        "throttled": 1,
        "abandoned_pages": 2,
        "waited_seconds": 0 + 4 + 7,
    }


def make_poll_pages(*times_by_id: dict) -> list[dict]:
    return [
        page(
            "payin",
            body([{"id": id, "created_on": time} for id, time in times.items()]),
            poll_no,
        )
        for poll_no, times in enumerate(times_by_id, start=1)
    ]


def test_lookback_coverage(spark, tmp_path):
    first_poll = {"a": "2024-01-02 12:00", "b": "2024-01-02 11:30"}
    second_poll = first_poll | {
        "tie": "2024-01-02 12:00",
        "late": "2024-01-02 11:00",
        "old": "2023-01-01",
    }
    data_dir = write_data_dir(
        tmp_path, feed_pages=make_poll_pages(first_poll, second_poll)
    )
    assert to_sorted_rows(lookback_coverage(spark, data_dir, [0, HOUR, DAY])) == [
        ("payin", 0, 1, 2, 1),
        ("payin", 3_600, 2, 1, 2),
        ("payin", 86_400, 2, 1, 2),
    ]


def test_future_dated_record_blocks_records_in_later_polls(spark, tmp_path):
    first_poll = {
        "a": "2024-06-01",
        "slight skew": "2025-01-01 00:30",
        "future": "2050-01-01",
    }
    second_poll = {"a": "2024-06-01", "held back": "2025-01-01 00:45"}
    result_df = future_dated_records(
        spark,
        write_data_dir(tmp_path, feed_pages=make_poll_pages(first_poll, second_poll)),
    )
    assert to_sorted_rows(result_df) == [
        ("payin", 1, 1, utc("2050-01-01"), 0),
        ("payin", 2, 0, None, 1),
    ]


def test_reconciliation_counts_each_bronze_row_in_one_category(spark, tmp_path):
    records = [("a", "1", "10:00")] * 2
    records += [("b", "2", "09:00"), ("c", "3", "11:00"), ("d", "x", "11:00")]
    payins = [
        dict(id=i, txn_amount=a, created_on=utc(f"2024-01-01 {t}"))
        for i, a, t in records
    ]
    facts = [
        dict(
            id="a",
            txn_amount=1.0,
            txn_type="PAYIN",
            ts=parse_naive_datetime("2024-01-01 10:00"),
        )
    ]
    data_dir = write_data_dir(tmp_path, bronze_payins=payins, fact_transactions=facts)
    [result] = bronze_fact_reconciliation(spark, data_dir).collect()
    assert (result.bronze_rows, result.loaded_rows, result.missing_rows) == (5, 1, 2)
    assert (result.waiting_rows, result.bad_amount_rows) == (1, 1)


@pytest.mark.parametrize("span", [DAY, DAY + 1, 90 * MINUTE, HOUR, 20 * MINUTE, 0])
def test_peak_velocity_across_window_sizes_with_duplicates_and_nulls(
    spark, tmp_path, span
):
    rng = random.Random(span)
    window_size = timedelta(microseconds=span)
    facts = []
    expected = []
    for merchant_id, txn_type in product(
        ["", *map(str, range(60))], ["PAYIN", "", None]
    ):
        step = timedelta(minutes=rng.choice([1, 10, 30, 60, 360]))
        payments = [
            (
                parse_naive_datetime("1969-12-31") + step * rng.randrange(150),
                rng.choice([None, -1.5, 2.25, 7.0]),
            )
            for _ in range(rng.randint(1, 30))
        ]
        payments += payments[: rng.randrange(3)]
        windows = {
            end: [a or 0 for ts, a in payments if end - window_size < ts <= end]
            for end, _ in payments
        }
        peak_end = min(windows, key=lambda end: (-len(windows[end]), end))
        amount = Decimal(f"{sum(windows[peak_end]):.2f}")
        expected.append(
            (
                merchant_id,
                txn_type,
                len(windows[peak_end]),
                peak_end,
                amount,
                len(payments),
            )
        )
        group_key = {"merchant_id": merchant_id, "txn_type": txn_type}
        facts += [
            group_key | {"ts": ts, "txn_amount": a}
            for ts, a in [*payments, (None, 1.0)]
        ]
    facts += [
        {"txn_type": "PAYIN", "ts": parse_naive_datetime("2024-01-01")},
        {"merchant_id": "timeless"},
    ]
    result_df = merchant_peak_velocity(
        spark, write_data_dir(tmp_path, fact_transactions=facts), span
    )
    assert to_sorted_rows(result_df) == sort_rows(expected)


def test_peak_velocity_is_empty_without_facts(spark, tmp_path):
    assert merchant_peak_velocity(spark, write_data_dir(tmp_path)).collect() == []


def test_fifo_funding_with_shortfalls_duplicates_and_nulls(spark, tmp_path):
    january = parse_naive_datetime("2024-01-01")
    february = parse_naive_datetime("2024-02-01")
    large_amount = 999_999_999_999.0
    payments = [
        *[("short", "PAYIN", "in", january, 10.0)] * 2,
        ("short", "PAYIN", "in", february, 5.0),
        ("short", "PAYIN", None, january, 99.0),
        ("short", "PAYOUT", "out", january, 18.0),
        ("short", "PAYOUT", "more", february, 1.0),
        ("even", "PAYIN", "in", february, 4.0),
        ("even", "PAYOUT", "out", january, 4.0),
        ("unfunded", "PAYOUT", "out", january, 2.0),
        ("timeless", "PAYIN", "lost", None, 1.0),
        ("timeless", "PAYIN", "in", january, 2.0),
        (None, "PAYOUT", "out", january, 3.0),
        *[("rich", "PAYIN", f"in{n}", january, large_amount) for n in range(20)],
        ("rich", "PAYOUT", "out", january, 7.0),
    ]
    column_names = ["merchant_id", "txn_type", "id", "ts", "txn_amount"]
    facts = [dict(zip(column_names, row), status="SUCCESS") for row in payments]
    result_df = payout_fifo_funding(
        spark, write_data_dir(tmp_path, fact_transactions=facts)
    )
    assert to_sorted_rows(result_df) == sort_rows(
        [
            ("short", "out", january, "in", january, Decimal("10.00")),
            ("short", "out", january, "in", february, Decimal("5.00")),
            ("short", "out", january, None, None, Decimal("3.00")),
            ("short", "more", february, None, None, Decimal("1.00")),
            ("even", "out", january, "in", february, Decimal("4.00")),
            ("unfunded", "out", january, None, None, Decimal("2.00")),
            ("rich", "out", january, "in0", january, Decimal("7.00")),
        ]
    )


def test_fifo_funding_is_empty_without_facts(spark, tmp_path):
    assert payout_fifo_funding(spark, write_data_dir(tmp_path)).collect() == []
