"""Atomic multi-directory commits, for file systems with atomic directory renames.

Each write in a transaction is staged in a `draft=<label>` directory. The transaction commits by
creating a single marker, after which its staged directories are renamed to `part=<label>`. Any
reader that finds a staged directory with a commit marker completes the rename. A transaction's
directories therefore become visible together or not at all, and a plain listing shows the
committed ones.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from adloom.storage.files import FileSystem

COMMIT_MARKERS_DIR = "_steps"
ADDS, REPLACES = "adds", "replaces"

_rename_lock = threading.Lock()


class Attempt(NamedTuple):
    """A single attempt of the transaction `name`, identified by a unique `token`."""

    token: str
    name: str

    @classmethod
    def at(cls, name: str) -> Attempt:
        return cls(uuid.uuid4().hex[:16], name)


class Part(NamedTuple):
    """One attempt's output under `folder`. Its `mode` is to append to or replace earlier parts."""

    folder: str
    number: int
    mode: str
    attempt: Attempt

    @property
    def name(self) -> str:
        return f"part={self.number:09d}-{self.mode}-{self.attempt.token}-{self.attempt.name}"

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def draft(self) -> str:
        return f"{self.folder}/draft{self.name.removeprefix('part')}"


class Parts:
    """Lists and commits the parts in the directories under `root`."""

    def __init__(self, files: FileSystem, root: str) -> None:
        self._files = files
        self._root = root

    def finished(self, directory: str) -> list[Part]:
        """Return a directory's committed parts, oldest first, completing any pending renames."""
        parts, staged_parts = self._listed(directory)
        for staged_part in staged_parts:
            if self._files.exists(self._marker(staged_part.attempt)):
                self._reveal(staged_part)
                parts.add(staged_part)
        return sorted(parts)

    def live(self, directory: str) -> list[Part]:
        """Return the committed parts from the latest replace onward, or all if there is none."""
        parts = self.finished(directory)
        return parts[
            max((i for i, p in enumerate(parts) if p.mode == REPLACES), default=0) :
        ]

    def abandoned(self, directory: str) -> list[Part]:
        """Return staged parts of interrupted transactions that a later commit has superseded."""
        latest_number = self.last_number(directory)
        return sorted(
            part for part in self._listed(directory)[1] if part.number <= latest_number
        )

    def last_number(self, directory: str) -> int:
        return max((part.number for part in self.finished(directory)), default=0)

    def new(self, directory: str, mode: str, attempt: Attempt) -> Part:
        return Part(
            f"{self._root}/{directory}", self.last_number(directory) + 1, mode, attempt
        )

    def publish(self, attempt: Attempt, staged_parts: Iterable[Part]) -> None:
        self._files.make_folder(self._marker(attempt))
        for staged_part in staged_parts:
            self._reveal(staged_part)

    def has_finished(self, transaction_name: str) -> bool:
        return bool(
            self._files.names(f"{self._root}/{COMMIT_MARKERS_DIR}/{transaction_name}")
        )

    def _marker(self, attempt: Attempt) -> str:
        return f"{self._root}/{COMMIT_MARKERS_DIR}/{attempt.name}/{attempt.token}"

    def _reveal(self, part: Part) -> None:
        with _rename_lock:
            try:
                self._files.rename(part.draft, part.path)
            except OSError:
                if not self._files.exists(part.path):
                    raise

    def _listed(self, directory: str) -> tuple[set[Part], set[Part]]:
        path = f"{self._root}/{directory}"
        parts_by_state: dict[str, set[Part]] = {"part": set(), "draft": set()}
        for entry in self._files.names(path):
            state, _, label = entry.partition("=")
            if state in parts_by_state:
                number, mode, *attempt_fields = label.split("-", 3)
                parts_by_state[state].add(
                    Part(path, int(number), mode, Attempt(*attempt_fields))
                )
        return parts_by_state["part"], parts_by_state["draft"]
