"""Tests for the recurring load job: hand-computed expected results and failure recovery."""

import json
import random
import time
from unittest import mock

import pytest

from tests.building import body, make_input_df, page, parse_naive_datetime
from tillflow.operators.summary import build_merchant_summary
from tillflow.plans import upserts
from tillflow.sources import leases
from tillflow.sources.files import Folder
from tillflow.sources.leases import LeaseLostError, RunInProgressError
from tillflow.sources.table import Table
from tillflow.workspace import get_shared_dir


def merchant(id, name, category, kyc_status, day):
    created_on = f"2024-01-0{day}T00:00:00Z"
    return dict(
        id=id,
        name=name,
        category=category,
        kyc_status=kyc_status,
        created_on=created_on,
    )


def payment(id, merchant_id, txn_amount, created_on, status="SUCCESS"):
    return dict(
        id=id,
        merchant_id=merchant_id,
        txn_amount=txn_amount,
        status=status,
        created_on=created_on,
    )


def poll(spark, poll_no, **feeds):
    pages = [page(name, body(records), poll_no) for name, records in feeds.items()]
    return make_input_df(spark, "feed_pages", pages)


def read_ids(table: Table) -> list[str]:
    return sorted(row.id for row in table.read().select("id").collect())


FIRST_LOAD = {
    "merchant": [
        merchant("m1", "Acme", "retail", "VERIFIED", 1),
        merchant("m2", "Acme", "retail", "VERIFIED", 1),
        merchant("m3", "Bolt", "travel", "PENDING", 1),
        merchant("m4", "Cove", "food", "VERIFIED", 1),
        merchant("m5", "Dune", None, None, 1),
    ],
    "payin": [
        payment("p1", "m1", "100.50", "2024-01-02T10:00:00Z"),
        payment("p2", "m2", "50", "2024-01-02T16:30:00+05:30", "FAILED"),
        payment("p3", "m3", None, "2024-01-02T11:30:00Z"),
        payment("p4", "m9", "70", "2024-01-02T12:00:00Z"),
        payment("p5", "m1", "5", "not-a-date"),
        payment("p6", "m1", "5", "1970-01-01T00:00:00Z"),
    ],
    "payout": [
        payment("o1", "m1", "30.25", "2024-01-02T09:00:00Z"),
        payment("o2", "m5", "10", "2024-01-02T09:30:00Z"),
        payment("o2", "m5", "10", "2024-01-02T09:30:00Z"),
    ],
}
SECOND_LOAD = {
    "merchant": [
        *FIRST_LOAD["merchant"],
        merchant("m9", "Echo", "games", "VERIFIED", 3),
        merchant("m3", "Bolt", "travel", "VERIFIED", 3),
    ],
    "payin": [
        *FIRST_LOAD["payin"],
        payment("p7", "m1", "1", "2024-01-02T12:00:00Z"),
        payment("p8", "m1", "2", "2024-01-02T08:00:00Z"),
        payment("p9", "m3", "20", "2024-01-03T00:00:00Z"),
    ],
    "payout": [*FIRST_LOAD["payout"], payment("o3", "m3", "4", "2024-01-02T10:00:00Z")],
}
FIRST_SUMMARY = [
    ("Acme", "retail", "VERIFIED", 150.5, 30.25, 3),
    ("Bolt", "travel", "PENDING", 0.0, 0.0, 1),
    ("Dune", None, None, 0.0, 20.0, 2),
]
SECOND_SUMMARY = [
    ("Acme", "retail", "VERIFIED", 150.5, 30.25, 3),
    ("Bolt", "travel", "PENDING", 20.0, 4.0, 3),
    ("Bolt", "travel", "VERIFIED", 20.0, 4.0, 3),
    ("Dune", None, None, 0.0, 20.0, 2),
    ("Echo", "games", "VERIFIED", 70.0, 0.0, 1),
]


def test_upserting_polls_is_idempotent(spark, warehouse):
    for poll_no, feeds in [
        (1, FIRST_LOAD),
        (2, SECOND_LOAD),
        (2, SECOND_LOAD),
        (1, FIRST_LOAD),
    ]:
        pages_df = poll(spark, poll_no, **feeds)
        upserts.merge_transactions(upserts.transaction_table(warehouse), pages_df)
        upserts.merge_merchants(upserts.merchant_table(warehouse), pages_df)
    transactions = upserts.transaction_table(warehouse).read().collect()
    assert len(transactions) == 11 and {row.last_poll for row in transactions} == {2}
    changed_df = upserts.merchant_table(warehouse).read().filter("changed_in_poll = 2")
    assert sorted(row.merchant_id for row in changed_df.collect()) == ["m3", "m9"]


def test_warehouse_rejects_concurrent_runs(warehouse):
    with warehouse.exclusive_run(lease=3):
        with pytest.raises(RunInProgressError), warehouse.exclusive_run(lease=4):
            pass
    with warehouse.exclusive_run(lease=0.1):
        pass


def test_lease_of_killed_run_expires(spark, warehouse):
    Folder(spark, f"{warehouse.root}/running").create_text(
        f"{time.time() + 1}-killed", ""
    )
    with warehouse.exclusive_run(lease=3):
        pass


def test_failed_renewal_is_retried_and_lost_lease_aborts_run(spark, warehouse):
    fact_df = make_input_df(
        spark,
        "fact_transactions",
        [{"txn_type": "PAYIN", "ts": parse_naive_datetime("2024-01-01")}],
    )
    storage_outage = mock.patch.object(
        leases, "_new_ticket", side_effect=OSError("storage is away")
    )
    with warehouse.exclusive_run(lease=3):
        with storage_outage:
            time.sleep(1)
        time.sleep(2.5)
        warehouse.facts().append(fact_df)
    with pytest.raises(LeaseLostError), warehouse.exclusive_run(lease=0.6):
        with storage_outage:
            time.sleep(1)
        warehouse.facts().append(fact_df)
    assert warehouse.facts().read().count() == 1
