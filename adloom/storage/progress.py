"""Checkpoints for incremental reads of a growing table or directory.

Files are selected before any is opened, so the cost of a run scales with its new input. A job
saves its checkpoint in the same transaction as its results.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from adloom.storage.files import FileSystem, as_pattern
from adloom.storage.parts import REPLACES
from adloom.storage.warehouse import Transaction, Warehouse
from adloom.tables import Table


class ReadCheckpoint(NamedTuple):
    """The position for a reader to save once it has processed its current batch."""

    note: str
    position: Any

    def save(self, txn: Transaction) -> None:
        txn.note(self.note, self.position)


class IncrementalBatch(NamedTuple):
    """A reader's unprocessed `rows`, and whether the table `has_changed` since its checkpoint.

    If previously read files were removed or rewritten, new rows can't be distinguished from old
    ones. In that case, as on the first call, `rows` is the full table and `from_start` is true.
    """

    rows: DataFrame
    has_changed: bool
    from_start: bool
    progress: ReadCheckpoint


def read_new_rows(
    warehouse: Warehouse, table: Table, reader_name: str
) -> IncrementalBatch:
    """Read rows added to an unpartitioned table or its base since the reader's last checkpoint."""
    parts = warehouse.parts.live(table.name)
    last_replace_number = parts[0].number if parts and parts[0].mode == REPLACES else 0
    base_path = None if last_replace_number else warehouse.base_path(table)
    base_files = (
        FileSystem(warehouse.spark, base_path).stamps(base_path) if base_path else {}
    )
    position = {"files": base_files, "part": parts[-1].number if parts else 0}

    checkpoint_name = f"{reader_name}-{table.name}"
    saved = warehouse.note(checkpoint_name)
    can_resume = (
        saved
        and saved["part"] >= last_replace_number
        and saved["files"].items() <= base_files.items()
    )
    processed = saved if can_resume else {"files": {}, "part": 0}
    new_base_paths = [
        as_pattern(path) for path in base_files if path not in processed["files"]
    ]
    new_part_paths = [part.path for part in parts if part.number > processed["part"]]
    df = warehouse.scan(table, new_base_paths, base_path)
    if new_part_paths:
        df = df.unionByName(warehouse.scan(table, new_part_paths))
    return IncrementalBatch(
        df, saved != position, not can_resume, ReadCheckpoint(checkpoint_name, position)
    )


def list_unread_files(
    warehouse: Warehouse, directory: str, reader_name: str
) -> tuple[list[str], ReadCheckpoint]:
    """List files under `directory` that are new or modified since the reader's last checkpoint."""
    files = FileSystem(warehouse.spark, directory).stamps(directory)
    processed = warehouse.note(reader_name) or {}
    unread_paths = [
        as_pattern(path)
        for path, fingerprint in files.items()
        if processed.get(path) != fingerprint
    ]
    return unread_paths, ReadCheckpoint(reader_name, files)
