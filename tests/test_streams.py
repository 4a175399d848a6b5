"""Streaming results match batch results regardless of batching, order, duplicates or restarts."""

import random
import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_arrow_table,
    body,
    read_input_rows,
    utc,
    parse_naive_datetime,
)
from tests.comparing import to_sorted_rows
from tillflow.plans.warehouse import Warehouse
from tillflow.sources.inputs import read_input_stream
from tillflow.sources.table import Table
from tillflow.streaming import alerts, facts, pending, refresh, refunds, sessions
from tillflow.streaming.runner import AVAILABLE_NOW
from tillflow.workspace import ScratchSpace

FACTS = ["fact_transactions"]
PAYINS = ["bronze_payins"]
BOTH = ["bronze_payins", "bronze_payouts"]
STREAMS = {
    "stream_fact_dedup_append": (BOTH, facts.start_fact_append, Warehouse.facts),
    "stream_merchant_pnl": (FACTS, facts.start_live_summary, facts.live_summary),
    "stream_five_minute_totals": (
        FACTS,
        facts.start_five_minute_totals,
        facts.five_minute_totals,
    ),
    "stream_stuck_pending": (
        FACTS,
        pending.start_pending_watch,
        pending.overdue_transactions,
    ),
    "stream_failure_alerts": (
        PAYINS,
        alerts.start_failure_alerts,
        alerts.failure_alerts,
    ),
    "stream_payer_sessions": (
        PAYINS,
        sessions.start_payer_sessions,
        sessions.payer_sessions,
    ),
    "stream_refund_match": (BOTH, refunds.start_refund_match, refunds.quick_refunds),
}
TIME_PARTITIONED_STREAMS = sorted(
    STREAMS.keys() - {"stream_merchant_pnl", "stream_five_minute_totals"}
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Add a Parquet file to each input table; return a function that processes the new files."""

    def write_batch(start, **tables):
        for name, rows in tables.items():
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{file_index}.parquet"
            )

        def process_available():
            sources = [read_input_stream(spark, str(tmp_path), name) for name in tables]
            start(warehouse, *sources, trigger=AVAILABLE_NOW).awaitTermination()

        return process_available

    return write_batch


def test_redelivery_does_not_duplicate_fact_or_quarantine_rows(
    odd_data, warehouse, deliver
):
    tables = {name: read_input_rows(odd_data, name) for name in BOTH}
    row_counts = []
    for _ in range(2):
        deliver(facts.start_fact_append, **tables)()
        row_counts.append(
            (warehouse.facts().read().count(), warehouse.quarantine().read().count())
        )
    assert row_counts[0] == row_counts[1] and all(row_counts[0])


def attempt(time: str, status: str = "FAILED") -> dict:
    return {
        "merchant_id": "m",
        "payer_id": "p",
        "status": status,
        "created_on": utc(time),
    }


def test_late_successes_retract_alerts_only_in_affected_windows(warehouse, deliver):
    deliver(
        alerts.start_failure_alerts, bronze_payins=[attempt("2024-01-31 23:56")] * 5
    )()
    assert alerts.failure_alerts(warehouse).read().count() == 3
    successes = [attempt("2024-02-01 00:00", "SUCCESS")] * 5
    deliver(alerts.start_failure_alerts, bronze_payins=successes)()
    remaining = to_sorted_rows(alerts.failure_alerts(warehouse).read())
    assert remaining == [("m", utc("2024-01-31 23:45"), 5, 5)]


def test_late_attempt_merges_sessions_across_months(warehouse, deliver):
    early = "2024-01-05 00:00"
    first = "2024-01-31 23:40"
    last = "2024-02-01 00:40"
    deliver(
        sessions.start_payer_sessions,
        bronze_payins=list(map(attempt, [early, first, last])),
    )()
    deliver(
        sessions.start_payer_sessions,
        bronze_payins=[attempt("2024-02-01 00:10", "SUCCESS")],
    )()
    assert to_sorted_rows(sessions.payer_sessions(warehouse).read()) == [
        ("p", "m", utc(early), utc(early), 1, 1, False),
        ("p", "m", utc(first), utc(last), 3, 2, True),
    ]


def test_any_later_row_marks_pending_overdue_and_late_status_clears_it(
    warehouse, deliver
):
    def ingest_and_get_states(txn_id, status, time):
        row = {
            "id": txn_id,
            "txn_type": "PAYIN",
            "status": status,
            "ts": parse_naive_datetime(time),
        }
        deliver(pending.start_pending_watch, fact_transactions=[row])()
        return [
            row.state
            for row in pending.overdue_transactions(warehouse).read().collect()
        ]

    assert ingest_and_get_states("t", "PENDING", "2024-01-31 12:00") == []
    assert ingest_and_get_states(None, None, "2024-03-01 00:00") == ["open"]
    assert ingest_and_get_states("t", "SUCCESS", "2024-02-01 12:00") == []


def test_refresh_can_start_before_first_poll_arrives(warehouse):
    refresh.start_refresh(warehouse, AVAILABLE_NOW).awaitTermination()
    assert warehouse.summary().read().isEmpty()


@pytest.mark.parametrize("name", TIME_PARTITIONED_STREAMS)
def test_year_old_row_does_not_scan_intermediate_partitions(warehouse, deliver, name):
    table_names, start, _ = STREAMS[name]

    def ingest_days(*days: str) -> None:
        rows = [
            attempt(day, status)
            | {
                "id": f"{day} {status}",
                "txn_type": "PAYIN",
                "ts": parse_naive_datetime(day),
            }
            | {"refund_of": f"{day} SUCCESS"}
            for day in days
            for status in ["PENDING", "SUCCESS", *["FAILED"] * 5]
        ]
        deliver(start, **dict.fromkeys(table_names, rows))()

    ingest_days("2023-01-15", "2023-06-15", "2024-01-15")
    path_patch = mock.patch.object(
        Table, "_full_path", autospec=True, side_effect=Table._full_path
    )
    with path_patch as path_spy:
        ingest_days("2023-01-15", "2024-01-16")
    months = {
        re.search(r"period=(\d+-\d+)", call.args[1].path)[1]
        for call in path_spy.call_args_list
    }
    assert "2023-01" in months and months <= {"2023-01", "2024-01"}

    for commits_dir in Path(warehouse.root).glob("*/commits"):
        table = warehouse.named(commits_dir.parent.name)
        rows_before = to_sorted_rows(table.read())
        table.repack()
        assert (
            to_sorted_rows(table.read()) == rows_before and table.newest_period_start()
        )


def test_late_pending_row_is_matched_to_next_status(warehouse, deliver):
    def ingest_and_get_overdue(*events):
        rows = [
            {
                "id": "t",
                "txn_type": "PAYIN",
                "status": s,
                "ts": parse_naive_datetime(day),
            }
            for s, day in events
        ]
        deliver(pending.start_pending_watch, fact_transactions=rows)()
        return [
            row[2:]
            for row in to_sorted_rows(pending.overdue_transactions(warehouse).read())
        ]

    assert (
        ingest_and_get_overdue(
            *(("FAILED", f"2024-0{month}-10") for month in (1, 3, 5))
        )
        == []
    )
    resolved_late = [
        (
            parse_naive_datetime("2024-02-01"),
            parse_naive_datetime("2024-03-10"),
            "resolved_late",
        )
    ]
    assert ingest_and_get_overdue(("PENDING", "2024-02-01")) == resolved_late
    assert ingest_and_get_overdue(("PENDING", "2024-04-01")) == resolved_late
    assert ingest_and_get_overdue(("PENDING", "2024-01-09 12:00")) == []


def test_pending_watch_materializes_only_required_rows_in_separate_directories(deliver):
    rows = [
        {
            "id": f"t{n}",
            "txn_type": "PAYIN",
            "status": status,
            "ts": parse_naive_datetime("2024-01-01"),
        }
        for n, status in enumerate(["PENDING"] * 3 + ["SUCCESS"] * 200)
    ]
    materialize = ScratchSpace.materialize
    row_counts = Counter()

    def materialize_and_count(scratch, *args):
        materialized_df = materialize(scratch, *args)
        for file in materialized_df.inputFiles():
            row_counts[file.rpartition("/")[0]] += pq.read_metadata(file).num_rows
        return materialized_df

    with mock.patch.object(ScratchSpace, "materialize", materialize_and_count):
        deliver(pending.start_pending_watch, fact_transactions=rows)()
    assert sorted(row_counts.values()) == [3, 3, 200]


@pytest.mark.parametrize(
    ("id", "status"),
    [("other", "SUCCESS"), ("other", None), (None, "PENDING"), ("t", None)],
)
def test_rows_that_open_no_pending_state_still_advance_event_time(
    warehouse, deliver, id, status
):
    def ingest_and_get_overdue(*rows):
        deliver(pending.start_pending_watch, fact_transactions=list(rows))()
        return to_sorted_rows(pending.overdue_transactions(warehouse).read())

    pending_row = {
        "id": "t",
        "status": "PENDING",
        "ts": parse_naive_datetime("2024-01-01"),
    }
    later_row = {
        "id": id,
        "status": status,
        "ts": parse_naive_datetime("2024-01-02 00:00:00.000001"),
    }
    assert (
        ingest_and_get_overdue()
        == ingest_and_get_overdue(pending_row, pending_row)
        == []
    )
    assert ingest_and_get_overdue(later_row, later_row) == [
        (None, "t", parse_naive_datetime("2024-01-01"), None, "open")
    ]
