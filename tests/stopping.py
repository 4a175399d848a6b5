"""Simulate a process crashing after writing rows but before committing them."""

from collections.abc import Callable
from itertools import count
from unittest import mock

from tillflow.sources.table import Table

_MESSAGE = "stopped for the test"


def run_with_restarts(action: Callable[[], object]) -> int:
    """Interrupt ``action`` at each table's first commit and rerun it. Return the restart count."""
    original_commit = Table._commit
    interrupted_paths = set()

    def fail_first_commit(table: Table, *args, **kwargs) -> None:
        if table.path not in interrupted_paths:
            interrupted_paths.add(table.path)
            raise InterruptedError(_MESSAGE)
        original_commit(table, *args, **kwargs)

    with mock.patch.object(Table, "_commit", fail_first_commit):
        for restarts in count():
            try:
                action()
                return restarts
            except Exception as error:
                if _MESSAGE not in str(error):
                    raise
