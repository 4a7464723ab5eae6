"""Fault injection for failing a job at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from martwright.storage.commits import CommitLog


@contextmanager
def stopped_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure at the `number`th commit across all tables and expect the block to raise.

    The failure occurs before the commit is applied, or just after it if `after` is true.
    """
    original_advance, calls = CommitLog.advance, []

    def advance_with_fault(commit_log, head, **changes):
        calls.append(head)
        if len(calls) < number or after:
            original_advance(commit_log, head, **changes)
        if len(calls) == number:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "advance", advance_with_fault)
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped by the test"
        ):
            yield
