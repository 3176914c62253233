"""Best-fit decreasing bin packing over a length histogram (based on Krell et al., 2021).

Sequences with identical layouts are planned as a single id range, so the cost depends on the number
of distinct lengths rather than the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slots for the chunks ranked `first_rank` to `last_rank` among those of a given `length`.

    Consecutive sequences each receive `per_sequence` chunks, starting at `first_offset`.
    """

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Assign each chunk, longest first, to the fullest sequence with enough free space."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    # Sequence ranges as (free space per sequence, first id, sequence count), sorted fullest first.
    open_ranges = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_id, n_sequences = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            # The chosen sequence remains the best fit for this length until it runs out of space.
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence - 1,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    open_ranges, (free_space - per_sequence * length, first_id, n_used)
                )
            if n_used < n_sequences:
                insort(
                    open_ranges, (free_space, first_id + n_used, n_sequences - n_used)
                )
    return plan
