"""Arrow batches of texts as NumPy arrays, for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

_SPACE = 0x20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts in one array, each followed by a space.

    Text `i` has the words from `text_starts[i]` up to `text_starts[i + 1]`.
    """

    values: pa.LargeBinaryArray
    text_starts: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Batches:
    """Cut batches so that each holds at most `max_bytes` of `text`, and one text more."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
            for start, end in pairwise([0, *cuts, batch.num_rows]):
                yield batch.slice(start, end - start)


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `values` end to end, and where each starts, with the end as last entry."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def from_bytes(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of `as_bytes`."""
    buffers = [
        None,
        pa.py_buffer(starts.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, with the end as last entry."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of groups of these sizes: its group, and its place in that group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space."""
    data, starts = as_bytes(texts)
    data = np.insert(data, starts[1:], _SPACE)
    in_word = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
    closers = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    data[closers], in_word[closers] = _SPACE, True
    data = data[in_word]
    word_starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    text_starts = np.searchsorted(closers, starts + np.arange(len(starts)))
    return Words(from_bytes(data, word_starts), text_starts)


def hash_each(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_words(words: pa.Array) -> np.ndarray:
    """Like `hash_each`, but faster where few values are distinct."""
    coded = words.dictionary_encode()
    return hash_each(coded.dictionary)[coded.indices.to_numpy()]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads each bit over the others."""
    product = hashes * _GOLDEN_RATIO
    product ^= product >> np.uint64(29)
    return product


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive codes, in log(width) passes."""
    hashes = codes.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return mix_hashes(hashes)
