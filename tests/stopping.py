"""Fault injection for failing a job just before or just after one of its steps commits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from adloom.storage.warehouse import Transaction, Warehouse


@contextmanager
def stopped_at(step_pattern: str, after: bool = False) -> Iterator[None]:
    """Fail steps matching `step_pattern` once their files are written, and expect the block to raise."""
    original_step = Warehouse.step

    @contextmanager
    def patched_step(warehouse: Warehouse, name: str) -> Iterator[Transaction]:
        should_fail = re.search(step_pattern, name)
        with original_step(warehouse, name) as transaction:
            yield transaction
            transaction.wait()
            if should_fail and not after:
                raise RuntimeError("stopped by the test")
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "step", patched_step)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
