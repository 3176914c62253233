"""Split texts into super-k-mers: runs of consecutive windows that share a minimiser.

A window's minimiser is its n-gram with the lowest hash, with ties going to the leftmost. Identical
windows have the same minimiser at the same offset, so partitioning runs by minimiser puts all
copies of a window in the same bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from adloom.llm.batches import (
    as_bytes,
    hash_words,
    expand_group_indices,
    split_words,
    window_hashes,
)

# Hot buckets are tracked by their low bits only, which bounds the sketch size however many exist.
HOT_SKETCH_CELLS = 1 << 22

_POSITION_BITS = 20
_WINDOWS_PER_CHUNK = 1 << 16
_MAX_CACHE_BYTES = 16 << 20


class ByteUnits:
    """Texts concatenated into one byte sequence, where text `i` starts at `text_starts[i]`."""

    def __init__(self, texts: pa.Array) -> None:
        self._bytes, self.text_starts = as_bytes(texts)
        self._data = self._bytes.tobytes()

    def codes(self) -> np.ndarray:
        return self._bytes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self._data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


class WordUnits:
    """The word-level equivalent of `ByteUnits`. In a slice, each word is followed by one space."""

    def __init__(self, texts: pa.Array) -> None:
        self._words, self.text_starts = split_words(texts)
        self._bytes = ByteUnits(self._words)

    def codes(self) -> np.ndarray:
        return hash_words(self._words)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        word_starts = self._bytes.text_starts
        return self._bytes.slices(word_starts[starts], word_starts[ends])


Units = ByteUnits | WordUnits


@dataclass(frozen=True)
class WindowConfig:
    """The window size (`length`) and minimiser n-gram size (`gram`), both measured in `units`."""

    units: type[Units]
    length: int
    gram: int

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.gram
            < self.length
            <= (1 << _POSITION_BITS) - _WINDOWS_PER_CHUNK
        ):
            raise ValueError(
                f"a window of {self.length} cannot have minimisers of {self.gram}"
            )

    @property
    def n_grams(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per run."""
        return self.length - self.gram + 1

    @property
    def split_sizes(self) -> tuple[int, int]:
        """The maximum number of windows per sub-run after a hot run's first and second split."""
        return math.isqrt(self.n_grams), 1


class Runs(NamedTuple):
    """Runs of `size` windows beginning at offset `start`, with the minimiser at offset `anchor`."""

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray

    def where(self, indexer: np.ndarray) -> Runs:
        return Runs(*(column[indexer] for column in self))


class _SentCounter:
    """Per-task counts of run contents. Above the memory limit, the least frequent are evicted."""

    def __init__(self) -> None:
        self._times: Counter[bytes] = Counter()
        self._n_bytes = 0

    def twice_before(self, contents: np.ndarray) -> np.ndarray:
        """Count `contents` and return a mask of those already seen at least twice."""
        if self._n_bytes > _MAX_CACHE_BYTES:
            most_common, self._times, self._n_bytes = (
                self._times.most_common(),
                Counter(),
                0,
            )
            for content, count in most_common:
                if count == 1 or self._n_bytes > _MAX_CACHE_BYTES // 4:
                    break
                self._times[content] = count
                self._n_bytes += len(content)
        self._n_bytes += sum(map(len, contents))
        counter, counts = self._times, []
        for content in contents:
            counter[content] = count = counter.get(content, 0) + 1
            counts.append(count)
        return np.array(counts) > 2


class RunRouter:
    """Assigns a task's runs to buckets.

    A run that the task has already emitted twice is not shuffled again, as all its windows are known
    duplicates. To reduce skew, a run whose bucket is in a `hot` sketch cell is split into sub-runs,
    which are bucketed by a longer span of their content.
    """

    def __init__(self, config: WindowConfig, hot: Sequence[np.ndarray]) -> None:
        self._windows = config
        self._hot = hot
        self._sent = [_SentCounter() for _ in range(len(hot) + 1)]

    def __call__(self, units: Units) -> Iterator[tuple[Runs, list[bytes] | None]]:
        """Yield runs covering all windows, with their contents or None for known duplicates."""
        for runs in _minimiser_runs(units, self._windows):
            yield from self._route(units, runs, 0)

    def _route(
        self, units: Units, runs: Runs, depth: int
    ) -> Iterator[tuple[Runs, list | None]]:
        ends = runs.start + runs.size + self._windows.length - 1
        contents = np.array(units.slices(runs.start, ends), dtype=object)
        is_known_duplicate = self._sent[depth].twice_before(contents)
        if is_known_duplicate.any():
            yield _merge_adjacent_runs(runs.where(is_known_duplicate)), None
        is_hot = np.zeros(len(contents), bool)
        if depth < len(self._hot):
            is_hot = ~is_known_duplicate & _isin_sorted(
                runs.bucket % HOT_SKETCH_CELLS, self._hot[depth]
            )
        should_emit = ~is_known_duplicate & ~is_hot
        yield runs.where(should_emit), contents[should_emit].tolist()
        if is_hot.any():
            sub_runs = _split(units, runs.where(is_hot), self._windows, depth)
            yield from self._route(units, sub_runs, depth + 1)


def _minimiser_runs(units: Units, config: WindowConfig) -> Iterator[Runs]:
    """Yield the runs of all texts, processing windows in chunks that fit in the CPU cache."""
    codes = units.codes()
    text_starts = units.text_starts
    window_ends = np.maximum(text_starts[1:] - config.length + 1, text_starts[:-1])
    boundaries = np.concatenate([text_starts, window_ends])
    for offset in range(0, len(codes) - config.length + 1, _WINDOWS_PER_CHUNK):
        chunk = codes[offset : offset + _WINDOWS_PER_CHUNK + config.length - 1]
        gram_hashes = window_hashes(chunk, config.gram)
        anchors = _sliding_argmin(gram_hashes, config.n_grams)
        is_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(anchors))]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(anchors))
        anchors = anchors[starts]
        runs = Runs(
            starts + offset,
            sizes,
            anchors + offset,
            gram_hashes[anchors].view(np.int64),
        )
        text_indices = np.searchsorted(text_starts, runs.start, side="right") - 1
        yield runs.where(runs.start < window_ends[text_indices])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` hashes, packing indices into their low bits."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & position_mask).view(np.int64)


def _split(units: Units, runs: Runs, config: WindowConfig, depth: int) -> Runs:
    """Split runs by the distance from window start to anchor, which identical windows share.

    A sub-run's bucket is the hash of the span common to all windows in its distance range.
    """
    size = config.split_sizes[depth]
    min_distance = runs.anchor - (runs.start + runs.size - 1)
    max_distance = runs.anchor - runs.start
    parent_idx, sub_run_idx = expand_group_indices(
        max_distance // size - min_distance // size + 1
    )
    parents = runs.where(parent_idx)
    last_start = (
        parents.anchor - (min_distance[parent_idx] // size + sub_run_idx) * size
    )
    first_start = last_start - size + 1
    shared_spans = units.slices(last_start, first_start + config.length)
    buckets = np.fromiter(map(xxh3_64_intdigest, shared_spans), np.uint64).view(
        np.int64
    )
    start = np.maximum(first_start, parents.start)
    end = np.minimum(last_start + 1, parents.start + parents.size)
    return Runs(start, end - start, parents.anchor, buckets)


def _merge_adjacent_runs(runs: Runs) -> Runs:
    """Merge each sequence of contiguous runs into a single run."""
    ends = runs.start + runs.size
    group_starts = np.flatnonzero(np.concatenate([[True], runs.start[1:] != ends[:-1]]))
    return runs.where(group_starts)._replace(
        size=np.add.reduceat(runs.size, group_starts)
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values) < np.searchsorted(
        sorted_keys, values, side="right"
    )
