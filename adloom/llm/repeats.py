"""Spark pipeline for removing repeated windows: co-locate identical ones, then remove their spans.

Runs of windows (see `minimisers`) are shuffled to their buckets as compressed byte strings. The
caller supplies the function that finds repeats within buckets. A document sample is used only to
tune compression and choose which buckets to split, so it does not affect the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from adloom.functions.sql import aliased_columns
from adloom.llm.batches import Batches, split_batches
from adloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, checkpoint_to_scratch, keyed
from adloom.llm.minimisers import HOT_SKETCH_CELLS, RunRouter, Runs, Units, WindowConfig
from adloom.session import get_shuffle_partitions


class BucketedRuns(NamedTuple):
    """Runs from complete buckets: each run's `bucket` index, `content` and `anchor` offset in it."""

    bucket: np.ndarray
    content: pa.Array
    anchor: np.ndarray


# Returns the first and last repeated window of each run. The last is -1 if there are no repeats.
FindRepeats = Callable[[BucketedRuns, WindowConfig], tuple[np.ndarray, np.ndarray]]

_RUNS = (
    f"{DOC_KEY_SCHEMA}, bucket long, start int, size int, anchor int, content binary"
)
_SAMPLED_SHARE = 0.02
# The hot bucket threshold is half the average runs per shuffle partition, clamped to this range.
_MIN_HOT_RUNS, _MAX_HOT_RUNS = 1_000, 50_000
_DICTIONARY_BYTES = 100_000
_DICTIONARY_EXAMPLES = 8_000


def remove_repeats(
    docs: DataFrame, windows: WindowConfig, find: FindRepeats
) -> DataFrame:
    """Remove from each text the units covered by a window that also occurs at another position.

    Returns one row per input row: `doc_id`, `n_units`, `n_removed`, the maximal removed `spans`
    (`start` and exclusive `end`, in units), and `kept` (the bytes of the remaining units).
    """
    keyed_docs = keyed(docs)
    sample = checkpoint_to_scratch(keyed_docs.sample(_SAMPLED_SHARE, seed=0), "sample")
    dictionary = _train_dictionary(sample, windows)
    # A task's shuffle output depends on its row order, so sort to keep retries deterministic.
    runs = keyed_docs.sortWithinPartitions(*DOC_KEY).mapInArrow(
        partial(_send, windows, _find_hot_cells(sample, windows), dictionary), _RUNS
    )
    bucketed_runs = runs.repartition("bucket").sortWithinPartitions("bucket")
    repeated_spans = bucketed_runs.mapInArrow(
        partial(_find_repeated_spans, windows, find, dictionary),
        f"{DOC_KEY_SCHEMA}, start int, end int",
    )
    spans = repeated_spans.groupBy(*DOC_KEY).agg(
        *aliased_columns(spans="sort_array(collect_set(struct(start, end)))")
    )
    docs_with_spans = keyed_docs.join(
        checkpoint_to_scratch(spans, "spans"), DOC_KEY, "left"
    )
    return docs_with_spans.select(
        "doc_id", "text", "spans.start", "spans.end"
    ).mapInArrow(
        partial(_remove_spans, windows),
        "doc_id long, n_units long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary",
    )


def _train_dictionary(sample: DataFrame, windows: WindowConfig) -> bytes:
    """Train a shared zstd dictionary, which halves runs that are too short to compress alone."""
    runs = sample.mapInArrow(partial(_send, windows, [], None), _RUNS)
    examples = (
        runs.where("length(content) < 2000")
        .select("content")
        .take(_DICTIONARY_EXAMPLES)
    )
    try:
        contents = [bytes(row.content) for row in examples]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, contents, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _find_hot_cells(sample: DataFrame, windows: WindowConfig) -> list[np.ndarray]:
    """Return the sketch cells of the buckets estimated to be hot before each split level."""
    hot: list[np.ndarray] = []
    for _ in windows.split_sizes:
        runs = sample.mapInArrow(partial(_send, windows, list(hot), None), _RUNS)
        counts = checkpoint_to_scratch(runs.groupBy("bucket").count(), "buckets")
        n_runs = (counts.selectExpr("sum(count)").first()[0] or 0) / _SAMPLED_SHARE
        threshold = n_runs / get_shuffle_partitions(sample.sparkSession) / 2
        threshold = min(max(threshold, _MIN_HOT_RUNS), _MAX_HOT_RUNS) * _SAMPLED_SHARE
        cells = counts.where(f"count > {threshold}").selectExpr(
            f"int(pmod(bucket, {HOT_SKETCH_CELLS}))"
        )
        hot_cells = cells.distinct().toArrow()[0].to_numpy()
        if not len(hot_cells):
            break
        hot.append(np.sort(hot_cells))
    return hot


def _send(
    windows: WindowConfig,
    hot: list[np.ndarray],
    dictionary: bytes | None,
    batches: Batches,
) -> Batches:
    """Yield the bucketed runs of each text. Contents are uncompressed if `dictionary` is None."""
    router = RunRouter(windows, hot)
    compress = (
        bytes
        if dictionary is None
        else _make_codec(zstandard.ZstdCompressor, dictionary).compress
    )
    n_rows = 0
    for batch in split_batches(batches):
        units = windows.units(batch["text"])
        for runs, contents in router(units):
            if contents is None:
                # Known repeats only pass through the shuffle, so any evenly distributed key works.
                runs = runs._replace(bucket=runs.bucket + n_rows + runs.start)
                payloads = pa.nulls(len(runs.start), pa.binary())
            else:
                payloads = pa.array(list(map(compress, contents)), pa.binary())
            n_rows += len(payloads)
            yield _runs_to_batch(batch, units, runs, payloads)


def _runs_to_batch(
    texts: pa.RecordBatch, units: Units, runs: Runs, payloads: pa.Array
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(units.text_starts, runs.start, side="right") - 1
    return pa.record_batch(
        {
            **{name: texts[name].to_numpy()[doc_indices] for name in DOC_KEY},
            "bucket": runs.bucket,
            "start": (runs.start - units.text_starts[doc_indices]).astype(np.int32),
            "size": runs.size.astype(np.int32),
            "anchor": (runs.anchor - runs.start).astype(np.int32),
            "content": payloads,
        }
    )


def _find_repeated_spans(
    windows: WindowConfig, find: FindRepeats, dictionary: bytes, batches: Batches
) -> Batches:
    """Yield the span of each run's repeated windows. They share its anchor, so it is contiguous."""
    decompress = _make_codec(zstandard.ZstdDecompressor, dictionary).decompress
    for runs in _align_batches_to_buckets(batches):
        is_known_repeat = runs["content"].is_null().to_numpy(zero_copy_only=False)
        first = np.zeros(runs.num_rows, np.int32)
        last = np.where(is_known_repeat, runs["size"].to_numpy() - 1, -1).astype(
            np.int32
        )
        candidates = np.flatnonzero(~is_known_repeat)
        bucket_keys = runs["bucket"].to_numpy()[candidates]
        bucket_indices = np.cumsum(bucket_keys != np.roll(bucket_keys, 1))
        # Windows within a run are distinct, so a singleton bucket has no repeats.
        in_shared_bucket = np.bincount(bucket_indices)[bucket_indices] > 1
        if in_shared_bucket.any():
            candidates = candidates[in_shared_bucket]
            payloads = runs["content"].take(candidates).to_numpy(zero_copy_only=False)
            contents = pa.array(list(map(decompress, payloads)), pa.large_binary())
            anchors = runs["anchor"].to_numpy()[candidates]
            bucketed_runs = BucketedRuns(
                bucket_indices[in_shared_bucket], contents, anchors
            )
            first[candidates], last[candidates] = find(bucketed_runs, windows)
        start = runs["start"].to_numpy()
        spans = {"start": start + first, "end": start + last + windows.length}
        yield pa.record_batch(
            {**{name: runs[name] for name in DOC_KEY}, **spans}
        ).filter(last >= 0)


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rebatch input sorted by `bucket` so that no bucket crosses a batch boundary."""
    pending = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _make_codec(kind: type, dictionary: bytes):
    return (
        kind(dict_data=zstandard.ZstdCompressionDict(dictionary))
        if dictionary
        else kind()
    )


def _remove_spans(windows: WindowConfig, batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches):
        units = windows.units(batch["text"])
        n_units = np.diff(units.text_starts)
        raw_spans = zip(batch["start"].to_pylist(), batch["end"].to_pylist())
        spans = [
            list(_merge_spans(starts or [], ends or [])) for starts, ends in raw_spans
        ]
        cleaned_texts = []
        for offset, size, doc_spans in zip(units.text_starts, n_units, spans):
            bounds = offset + np.array(
                [0, *(bound for span in doc_spans for bound in span), size]
            )
            cleaned_texts.append(b"".join(units.slices(bounds[0::2], bounds[1::2])))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, spans_type),
                "kept": cleaned_texts,
            }
        )


def _merge_spans(starts: list[int], ends: list[int]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged_start = merged_end = -1
    for start, end in zip(starts, ends):
        if start > merged_end:
            if merged_end >= 0:
                yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    if merged_end >= 0:
        yield merged_start, merged_end
