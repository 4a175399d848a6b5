"""Tests for HTTP feed ingestion. URLs and responses are mocked, so no connection is opened."""

import json
import time
from dataclasses import replace
from io import BytesIO

import pytest
import requests
from tillflow.quality.requests import paged_feed_scan
from tillflow.quality.tables import mark_audit
from tillflow.sources.http_feeds import FeedClient, build_endpoints
from tillflow.sources.http_pages import (
    PageResponse,
    HttpTransport,
    RetryPolicy,
    fetch_page,
)
from tillflow.streaming import refresh
from tillflow.streaming.runner import AVAILABLE_NOW

PAGE = '{"data": ["café"]}'


class ScriptedTransport(HttpTransport, requests.adapters.BaseAdapter):
    """The real transport with a stub adapter that replays a list of responses."""

    def __init__(self, responses):
        super().__init__()
        self.answers = iter(responses)
        self.requests = []
        self.pauses = []
        self.session.mount("http://", self)

    def send(self, request, timeout=None, **_):
        self.requests.append((request.url, timeout))
        outcome = next(self.answers)
        if isinstance(outcome, Exception):
            raise outcome
        status, retry_after = outcome if isinstance(outcome, tuple) else (outcome, None)
        response = requests.Response()
        response.status_code, response.raw = status, BytesIO(PAGE.encode())
        response.headers.update({"Retry-After": retry_after} if retry_after else {})
        return response

    def wait(self, seconds):
        self.pauses.append(seconds)


@pytest.mark.parametrize(
    ("answers", "expected_body", "pauses"),
    [
        ([200], PAGE, []),
        ([503, 500, 502, 200], PAGE, [0, 4, 8]),
        ([504, 503, 503, 503], None, [0, 4, 8]),
        ([requests.ConnectionError(), requests.Timeout(), 200], PAGE, [0, 4]),
        ([(429, "7"), (413, "Mon, 01 Jan 2024 00:00:00 GMT"), 200], PAGE, [7, 4]),
        ([429], None, []),
        ([(429, "soon")], None, []),
        ([503, (404, "1")], None, [0]),
    ],
)
def test_fetch_page_follows_retry_policy(answers, expected_body, pauses):
    transport = ScriptedTransport(answers)
    body, failures = fetch_page(
        transport, RetryPolicy(), "http://feeds.invalid/payins", 3
    )
    assert (body, transport.pauses) == (expected_body, pauses)
    assert len(failures) == len(answers) - (body is not None)
    assert transport.requests == [
        ("http://feeds.invalid/payins?page=3", (5, 120))
    ] * len(answers)


def make_mock_transport(num_payin_pages: int, failing_page: int | None = None):
    """Return a mock feed client: one pay-in per page, one merchant, and 404 past the last page."""

    class MockTransport(HttpTransport):
        def get(self, url, page_no, timeouts):
            last_page = {"payins": num_payin_pages, "merchants": 1}.get(
                url.rsplit("/", 1)[1]
            )
            if last_page is None:
                return PageResponse(200, body='{"data": []}')
            if page_no > last_page or page_no == failing_page:
                return PageResponse(404)
            record = dict(
                id="m", merchant_id="m", txn_amount=page_no, created_on="2024-01-01"
            )
            page = {"data": [record], "meta": {"hasNextPage": page_no < last_page}}
            return PageResponse(200, body=json.dumps(page))

    return FeedClient(
        transport=MockTransport, connections=2, pages_per_run=3, first_wave_runs=2
    )


def test_landed_pages_are_loaded_by_stream_and_auditable(spark, warehouse):
    refresh.land_next_poll(
        warehouse,
        build_endpoints(spark, ["http://feeds.invalid"]),
        make_mock_transport(4),
    )
    refresh.start_refresh(warehouse, AVAILABLE_NOW).awaitTermination()
    assert warehouse.summary().read().first().txn_count == 4
    scan = (
        paged_feed_scan(spark, warehouse.root).filter("source_name = 'payin'").first()
    )
    assert (scan.outcome, scan.records) == ("last_page", 4)
    assert [row.state for row in mark_audit(spark, warehouse.root).collect()] == [
        "equal"
    ] * 4


def test_polling_runs_immediately_then_waits_for_trigger(spark, warehouse):
    endpoints = build_endpoints(spark, ["http://feeds.invalid"])
    slow_trigger = {"processingTime": "1000 days"}
    query = refresh.start_polling(
        warehouse, endpoints, make_mock_transport(2), slow_trigger
    )
    while query.isActive and not query.lastProgress:
        time.sleep(0.2)
    query.stop()
    assert query.exception() is None
    assert (warehouse.marks().step, warehouse.summary().read().first().txn_count) == (
        1,
        2,
    )


@pytest.mark.parametrize("source", ["landed", "polled"])
def test_stream_waits_for_lock_then_loads_exactly_once(
    spark, warehouse, caplog, source
):
    warehouse = replace(warehouse, lease=2)
    endpoints = build_endpoints(spark, ["http://feeds.invalid"])
    fast_trigger = {"processingTime": "1 second"}
    refresh.land_next_poll(warehouse, endpoints, make_mock_transport(2))

    def wait_for(condition) -> None:
        while query.isActive and not condition():
            time.sleep(0.2)
        assert query.isActive

    with warehouse.exclusive_run(lease=30):
        if source == "landed":
            query = refresh.start_refresh(warehouse, fast_trigger)
        else:
            query = refresh.start_polling(
                warehouse, endpoints, make_mock_transport(2), fast_trigger
            )
        wait_for(lambda: caplog.text.count("another run holds") >= 2)
        assert warehouse.marks().version == 0
    wait_for(lambda: warehouse.summary().version)
    query.stop()
    assert (
        warehouse.facts().read().count()
        == warehouse.summary().read().first().txn_count
        == 2
    )
