"""Executor-side HTTP page requests with retries.

This module imports nothing else from the library and is pickled by value with its tasks, so the
library doesn't need to be installed on the executors.
"""

import json
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import NamedTuple

import pyarrow as pa

# Sentinel status for a request that timed out or lost its connection.
NO_RESPONSE = 0
# Transient statuses are always retryable; throttled ones only with a Retry-After header.
TRANSIENT_STATUSES = (NO_RESPONSE, 500, 502, 503, 504)
THROTTLED_STATUSES = (413, 429)


class PageResponse(NamedTuple):
    """The response to a page request. ``body`` is set only on success."""

    http_status: int
    retry_after: int | None = None
    body: str | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Retry, backoff and timeout settings for requests. Durations are in seconds."""

    retries: int = 3
    backoff_factor: float = 2
    connect_timeout: float = 5
    read_timeout: float = 120

    def pause_after(self, response: PageResponse, failures: int) -> float | None:
        """Return the retry delay after ``failures`` failed attempts, or None to stop retrying."""
        throttled = (
            response.http_status in THROTTLED_STATUSES
            and response.retry_after is not None
        )
        if failures > self.retries or not (
            throttled or response.http_status in TRANSIENT_STATUSES
        ):
            return None
        return response.retry_after or self.backoff(failures)

    def backoff(self, failures: int) -> float:
        """Return the exponential backoff delay, used when the server doesn't specify one.

        The first retry is immediate.
        """
        return self.backoff_factor * 2 ** (failures - 1) if failures > 1 else 0


class HttpTransport:
    """A per-task HTTP session. Subclass it to add credentials or proxies to ``session``."""

    def __init__(self) -> None:
        try:
            import requests
        except ImportError as exc:
            raise RuntimeError("fetching feeds needs the package 'requests'") from exc
        self.session = requests.Session()

    def get(
        self, url: str, page_no: int, timeouts: tuple[float, float]
    ) -> PageResponse:
        try:
            response = self.session.get(url, params={"page": page_no}, timeout=timeouts)
        except OSError:
            return PageResponse(NO_RESPONSE)
        if not response.ok:
            return PageResponse(
                response.status_code,
                _parse_retry_after(response.headers.get("Retry-After")),
            )
        if "charset" not in response.headers.get("Content-Type", ""):
            response.encoding = "utf-8-sig"
        return PageResponse(response.status_code, body=response.text)

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)

    def close(self) -> None:
        self.session.close()


def fetch_page(
    transport: HttpTransport, policy: RetryPolicy, url: str, page_no: int
) -> tuple[str | None, list[PageResponse]]:
    """Fetch a page with retries and return its body (None on failure) and the failed responses."""
    timeouts = (policy.connect_timeout, policy.read_timeout)
    failures = []
    while (response := transport.get(url, page_no, timeouts)).body is None:
        failures.append(response)
        delay = policy.pause_after(response, len(failures))
        if delay is None:
            break
        transport.wait(delay)
    return response.body, failures


def fetch_runs(
    connect: Callable[[], HttpTransport],
    policy: RetryPolicy,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` from ``first_page`` to ``last_page``, or until pagination ends."""
    with closing(connect()) as transport:
        for batch in batches:
            for page_range in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_fetch_page_range(transport, policy, page_range)), schema
                )


def _fetch_page_range(
    transport: HttpTransport, policy: RetryPolicy, page_range: dict
) -> Iterator[dict]:
    for page_no in range(page_range["first_page"], page_range["last_page"] + 1):
        body, failures = fetch_page(transport, policy, page_range["url"], page_no)
        is_terminal = not _has_next_page(body)
        yield page_range | {
            "page_no": page_no,
            "fetched_at": datetime.now(UTC),
            "failed_requests": [failure._asdict() for failure in failures],
            "body": body,
            "ends_scan": is_terminal,
        }
        if is_terminal:
            return


def _has_next_page(body: str | None) -> bool:
    try:
        page = json.loads(body)
        has_records = isinstance(page["data"], list) and len(page["data"]) > 0
        return has_records and page["meta"]["hasNextPage"] is True
    except (ValueError, TypeError, KeyError):
        return False


def _parse_retry_after(retry_after: str | None) -> int | None:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after is None:
        return None
    if retry_after.strip().isdecimal():
        return int(retry_after)
    try:
        return max(0, int(parsedate_to_datetime(retry_after).timestamp() - time.time()))
    except ValueError:
        return None
