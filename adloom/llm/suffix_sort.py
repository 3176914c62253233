"""Sort selected suffixes of a byte string using hash comparisons (Karp and Rabin, 1987).

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. A merge sort
uses this comparison. The result is verified against the raw bytes, and the sort is retried with a
different base after a hash collision.
"""

from __future__ import annotations

import random
from typing import NamedTuple

import numpy as np

from adloom.llm.batches import expand_group_indices

_PRIME = (1 << 31) - 1


class Suffixes(NamedTuple):
    """Suffixes of `data` beginning at each `start` offset, truncated to `length` bytes."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray


class SuffixArray(NamedTuple):
    """Sorted suffix indices (`order`) and each one's LCP length with its predecessor (`common`).

    The LCP length is -1 for the first suffix in a group.
    """

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    suffixes: Suffixes, group_sizes: np.ndarray, prime: int = _PRIME
) -> SuffixArray:
    """Sort the suffixes within each consecutive group. The result is exact for any `prime`."""
    group_idx, positions = expand_group_indices(group_sizes)
    non_first = np.flatnonzero(positions)
    rng = random.Random(0)
    while True:
        comparator = _SuffixComparator(suffixes, rng.randrange(2, prime), prime)
        order = _merge_sort(comparator, positions, group_sizes[group_idx])
        lcp = np.full(len(order), -1)
        lcp[non_first] = comparator.common_extension(
            order[non_first - 1], order[non_first]
        )
        if _is_sorted(suffixes, order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)


class _SuffixComparator:
    """Vectorized suffix comparator that takes a logarithmic number of steps per pair."""

    def __init__(self, suffixes: Suffixes, base: int, prime: int) -> None:
        self._suffixes = suffixes
        self._prime = np.uint64(prime)
        self._powers = np.ones(len(suffixes.data) + 1, np.uint64)
        n_computed = 1
        while n_computed < len(self._powers):
            chunk = self._powers[n_computed : 2 * n_computed]
            chunk[:] = self._reduced(
                self._powers[: len(chunk)] * np.uint64(pow(base, n_computed, prime))
            )
            n_computed *= 2
        # Prefix sums are not reduced modulo the prime. Their differences stay correct on overflow.
        self._prefixes = np.zeros(len(self._powers), np.uint64)
        np.cumsum(self._powers[:-1] * suffixes.data, out=self._prefixes[1:])

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length, probing the full length first as most are duplicates."""
        _, start, length = self._suffixes
        low = np.zeros(len(a), np.int64)
        high = np.minimum(length[a], length[b])
        active, probe = np.arange(len(a)), high.copy()
        while len(active):
            is_equal = self._equal(start[a[active]], start[b[active]], probe)
            low[active[is_equal]] = probe[is_equal]
            high[active[~is_equal]] = probe[~is_equal] - 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) // 2
        return low

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a negative value where `a` sorts before `b`, 0 where equal, otherwise positive."""
        lcp = self.common_extension(a, b)
        return _byte_at(self._suffixes, a, lcp) - _byte_at(self._suffixes, b, lcp)

    def _equal(
        self, start_a: np.ndarray, start_b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Compare substring hashes, cross-multiplying because each has a factor of base**start."""
        hash_a = self._reduced(
            self._prefixes[start_a + length] - self._prefixes[start_a]
        )
        hash_b = self._reduced(
            self._prefixes[start_b + length] - self._prefixes[start_b]
        )
        return self._reduced(hash_a * self._powers[start_b]) == self._reduced(
            hash_b * self._powers[start_a]
        )

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        """Reduce modulo the prime. NumPy vectorizes division by a constant, but not `%`."""
        return values - values // self._prime * self._prime


def _merge_sort(
    comparator: _SuffixComparator, positions: np.ndarray, group_size: np.ndarray
) -> np.ndarray:
    """Merge all adjacent sorted blocks in each pass by ranking each suffix in its sibling block."""
    order = np.arange(len(positions))
    group_start = order - positions
    width = 1
    while width < group_size.max(initial=0):
        block = positions // width
        sibling_start = (block ^ 1) * width
        low = np.zeros(len(order), np.int64)
        high = np.clip(group_size - sibling_start, 0, width)
        active = np.flatnonzero(high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            other = order[group_start[active] + sibling_start[active] + middle]
            # Keep the sort stable: on ties, the suffix from the right block sorts last.
            sorts_after = (
                comparator.compare(order[active], other) + block[active] % 2 > 0
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
            active = active[low[active] < high[active]]
        target = group_start + block // 2 * 2 * width + positions % width + low
        order = order[np.argsort(target, kind="stable")]
        width *= 2
    return order


def _byte_at(suffixes: Suffixes, indices: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Return the byte at `offset` in each selected suffix, or -1 if past its end."""
    values = suffixes.data.take(suffixes.start[indices] + offset, mode="clip").astype(
        np.int16
    )
    return np.where(offset < suffixes.length[indices], values, -1)


def _is_sorted(
    suffixes: Suffixes, a: np.ndarray, b: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check that adjacent suffixes share `lcp` bytes, after which `a` ends or is less than `b`."""
    next_a = _byte_at(suffixes, a, lcp)
    next_b = _byte_at(suffixes, b, lcp)
    data = suffixes.data.tobytes()
    prefix_ranges = zip(
        suffixes.start[a].tolist(), suffixes.start[b].tolist(), lcp.tolist()
    )
    is_ordered = bool(((next_a < next_b) | (next_a < 0)).all())
    return is_ordered and all(
        data[i : i + n] == data[j : j + n] for i, j, n in prefix_ranges
    )
