"""File-based leases that prevent concurrent runs on the same tables."""

import logging
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tillflow.sources.files import Folder

log = logging.getLogger(__name__)

LEASE_SECONDS = 60

# Expiry time of each lease held by this process, keyed by lease directory path.
_lease_expiry_times: dict[str, float] = {}


class RunInProgressError(RuntimeError):
    """Another run holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease expired before it could be renewed, so another run may have started."""


@contextmanager
def exclusive(folder: Folder, lease: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold an exclusive lease for a ``with`` block, or raise ``RunInProgressError``.

    Each run writes a lease file (ticket) to ``folder`` before checking for others, so two runs
    can't both proceed. Acquisition is retried for ``lease`` seconds, the longest a killed run's
    lease can remain valid. A heartbeat thread renews the lease and retries failed renewals. Once
    the lease expires, committing to a table in a sibling directory of ``folder`` or exiting the
    block raises ``LeaseLostError``.
    """
    deadline = time.time() + lease
    while (ticket := _try_acquire_lease(folder, lease)) is None:
        if time.time() > deadline:
            raise RunInProgressError(f"another run holds {folder.path}")
        time.sleep(lease / 10)

    done = threading.Event()
    _lease_expiry_times[folder.path] = _parse_expiry(ticket)
    heartbeat = threading.Thread(
        target=_keep_lease_alive, args=[folder, ticket, lease, done], daemon=True
    )
    heartbeat.start()
    try:
        yield
        check_leases(folder.path)
    finally:
        done.set()
        heartbeat.join()


def check_leases(path: str) -> None:
    """Raise ``LeaseLostError`` if this process holds an expired lease in the parent of ``path``."""
    for lease_path, expiry in _lease_expiry_times.copy().items():
        if (
            lease_path.rpartition("/")[0] == path.rpartition("/")[0]
            and expiry < time.time()
        ):
            raise LeaseLostError(f"the lease on {lease_path} ran out")


def _keep_lease_alive(
    folder: Folder, ticket: str, lease: float, done: threading.Event
) -> None:
    while not done.wait(lease / 6) and time.time() < _parse_expiry(ticket):
        try:
            previous_ticket, ticket = ticket, _new_ticket(folder, lease)
            if time.time() >= _parse_expiry(previous_ticket):
                break
            _lease_expiry_times[folder.path] = _parse_expiry(ticket)
            folder.remove_own(previous_ticket)
        except Exception:
            log.warning("couldn't renew the lease on %s", folder.path, exc_info=True)
    done.wait()
    _lease_expiry_times.pop(folder.path, None)
    folder.remove_own(ticket)


def _new_ticket(folder: Folder, lease: float) -> str:
    ticket = f"{time.time() + lease:.3f}-{uuid.uuid4().hex}"
    folder.create_text(ticket, "")
    return ticket


def _parse_expiry(ticket: str) -> float:
    return float(ticket.split("-")[0])


def _try_acquire_lease(folder: Folder, lease: float) -> str | None:
    ticket = _new_ticket(folder, lease)
    other_tickets = [name for name in folder.names() if name != ticket]
    if folder.path not in _lease_expiry_times and all(
        _parse_expiry(name) < time.time() for name in other_tickets
    ):
        return ticket
    folder.remove_own(ticket)
    return None
