"""Commit log of small, numbered metadata files that list a stored table's data directories."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from martwright.storage.files import HadoopPath


class ConcurrentWriteError(RuntimeError):
    """Raised when another run commits to the table during a write. Retry the job."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. `folders` maps each range partition to its directory under `data/`."""

    number: int
    schema: dict[str, Any]
    key: list[str]
    partition_by: list[str]
    sort_by: list[str]
    range_by: str | None
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @property
    def layout(self) -> tuple[Any, ...]:
        return self.schema, self.key, self.partition_by, self.range_by


class CommitLog:
    """A table's commit history. A change is committed by creating the next numbered file."""

    def __init__(self, table: HadoopPath):
        self._table = table
        self._known: Commit | None = None

    def exist(self) -> bool:
        return self._file(0).exists()

    def head(self) -> Commit:
        """Return the latest commit from any writer."""
        if self._known is None or self._file(self._known.number + 1).exists():
            self._known = Commit(
                **json.loads(self._file(self._last_number()).read_text())
            )
        return self._known

    def advance(self, head: Commit, **changes: Any) -> None:
        """Commit `changes` on top of `head`, failing if another run has committed since."""
        self.add(replace(head, number=head.number + 1, **changes))

    def add(self, commit: Commit) -> None:
        try:
            self._file(commit.number).create_text(json.dumps(asdict(commit)))
        except FileExistsError as exc:
            raise ConcurrentWriteError(str(self._table)) from exc
        self._known = commit

    def _file(self, number: int) -> HadoopPath:
        return self._table / f"_commits/{number:010d}.json"

    def _last_number(self) -> int:
        """Binary search the contiguous commit numbers for the latest, avoiding a file listing."""
        if not self.exist():
            raise FileNotFoundError(f"there is no table at {self._table}")
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, key=lambda n: not self._file(n).exists()
            )
            - 1
        )
