"""Exact deduplication using a sharded cuckoo-filter index of text digests.

Texts are compared after ASCII lowercasing. Each map task pre-aggregates its rows in a local shard,
so even a text that makes up a third of the corpus is shuffled only once per task. Such hot keys are
salted when the group results are joined back to the input rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from adloom.llm.batches import Batches, split_batches
from adloom.llm.corpus import (
    checkpoint_to_scratch,
    keyed,
    select_one_row_per_key,
    texts,
)
from adloom.llm.cuckoo import CuckooFilter
from adloom.llm.digest_shard import DigestEntry, DigestShard
from adloom.operators.rows import with_columns
from adloom.operators.skew import hot_keys_by_size, join_salted
from adloom.session import estimated_bytes, create_literal_df, get_shuffle_partitions

# Row kinds in processing order: a shard's stored filter and entries, then the requests against it.
_FILTER, _ENTRY, _INSERT, _DELETE, _FIND = range(5)
_ROWS = pa.schema(
    {
        "kind": pa.int32(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "group_size": pa.int64(),
        "keep_id": pa.int64(),
        "key_hash": pa.int64(),
        "shard": pa.int64(),
    }
)

_INPUT_BYTES_PER_SHARD = 8 << 20
_MAX_SHARDS = 1 << 26
_MAX_FOLDED_BYTES = 32 << 20
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class DigestIndex:
    """An index of a corpus's distinct texts, in `n_shards` shards that each fit in task memory.

    The index is lazy and immutable: `insert` and `delete` return a new one. Call `save` between
    updates to avoid recomputing them on every use.
    """

    rows: DataFrame
    n_shards: int

    @classmethod
    def of(cls, docs: DataFrame, n_shards: int | None = None) -> DigestIndex:
        """Build an index of `docs`. If the index will grow, set `n_shards` for its final size."""
        spark = docs.sparkSession
        shards_by_size = min(
            estimated_bytes(docs) // _INPUT_BYTES_PER_SHARD, _MAX_SHARDS
        )
        n_shards = n_shards or max(shards_by_size, 16 * get_shuffle_partitions(spark))
        return cls(
            create_literal_df(spark, [], from_arrow_schema(_ROWS)), n_shards
        ).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        rows = spark.read.parquet(path)
        return cls(rows, rows.schema["shard"].metadata["n_shards"])

    def save(self, path: str) -> DigestIndex:
        """Write the index to a new directory and return the reloaded index."""
        self.rows.withMetadata("shard", {"n_shards": self.n_shards}).write.parquet(path)
        return self.load(self.rows.sparkSession, path)

    @property
    def entries(self) -> DataFrame:
        """One row per indexed `digest`, with `content`, `group_size`, `keep_id` and `key_hash`."""
        return self.rows.where(f"kind = {_ENTRY}").select(*DigestEntry._fields)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Upsert `docs`: each row creates an entry or is merged into its duplicate group."""
        return DigestIndex(self._send(docs, _INSERT), self.n_shards)

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Delete the entire duplicate group of each text in `docs`. Unknown texts are ignored."""
        return DigestIndex(self._send(docs, _DELETE), self.n_shards)

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up `docs` and return a report in the format of `find_exact_duplicates`.

        Unknown texts have a `group_size` of 0.
        """
        return _build_duplicate_report(docs, self._send(docs, _FIND))

    def _send(self, docs: DataFrame, kind: int) -> DataFrame:
        schema = from_arrow_schema(_ROWS)
        pre_aggregated = keyed(docs).mapInArrow(partial(_pre_aggregate, kind), schema)
        requests = with_columns(
            pre_aggregated, shard=f"pmod(xxhash64(digest), {self.n_shards})"
        )
        by_shard = self.rows.unionByName(requests).repartition("shard")
        sorted_rows = by_shard.sortWithinPartitions("shard", "kind")
        return sorted_rows.mapInArrow(partial(_process_shard_requests, kind), schema)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents with duplicate text. Null and empty texts form a single group.

    Returns one row per input row: `doc_id`, `keep_id` (the group's largest ID, null only if all its
    IDs are null), `group_size` (including repeated rows), `kept` (whether `doc_id` is `keep_id`, so
    also true for copies of the kept row) and `text_sha256` of the ASCII-lowercased text.
    """
    return _build_duplicate_report(docs, DigestIndex.of(docs).entries)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the largest ID per `find_exact_duplicates` group."""
    kept_keys = DigestIndex.of(docs).entries.selectExpr(
        "coalesce(keep_id, 0) AS key_id", "key_hash"
    )
    return select_one_row_per_key(docs, checkpoint_to_scratch(kept_keys, "kept"))


def _build_duplicate_report(docs: DataFrame, entries: DataFrame) -> DataFrame:
    groups = checkpoint_to_scratch(
        entries.select("digest", "keep_id", "group_size"), "groups"
    )
    digests = texts(docs).mapInArrow(_compute_digests, "doc_id long, digest binary")
    hot_keys = hot_keys_by_size("xxhash64(digest)", groups, "group_size")
    return join_salted(digests, groups, hot_keys, ["digest"], "left").selectExpr(
        "doc_id",
        "keep_id",
        "coalesce(group_size, 0) AS group_size",
        "group_size IS NOT NULL AND doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def _normalize_texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()


def _compute_digests(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        digests = [sha256(content).digest() for content in _normalize_texts(batch)]
        yield pa.record_batch({"doc_id": batch["doc_id"], "digest": digests})


def _pre_aggregate(kind: int, batches: Batches) -> Batches:
    """Combine duplicate texts map-side. Above the memory limit, flush the least frequent first."""
    shard = DigestShard()
    for batch in split_batches(batches):
        doc_ids = batch["doc_id"].to_pylist()
        key_hashes = batch["key_hash"].to_pylist()
        for content, doc_id, key_hash in zip(
            _normalize_texts(batch), doc_ids, key_hashes
        ):
            shard.insert(
                DigestEntry(sha256(content).digest(), content, 1, doc_id, key_hash)
            )
        if shard.n_bytes > _MAX_FOLDED_BYTES:
            yield from _rows_to_batches((kind, *entry, None) for entry in _evict(shard))
    yield from _rows_to_batches((kind, *entry, None) for entry in shard)


def _evict(shard: DigestShard) -> Iterator[DigestEntry]:
    for entry in sorted(shard, key=lambda entry: entry.group_size):
        if shard.n_bytes <= _MAX_FOLDED_BYTES // 4:
            break
        shard.delete(entry)
        yield entry


def _process_shard_requests(request: int, batches: Batches) -> Batches:
    """Process a partition's requests one shard at a time."""
    rows = (row for batch in batches for row in _batch_to_rows(batch))
    by_shard = groupby(rows, itemgetter(-1))
    return _rows_to_batches(
        row
        for shard_id, shard_rows in by_shard
        for row in _apply_shard_request(request, shard_id, shard_rows)
    )


def _apply_shard_request(
    request: int, number: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the matching entries for a lookup, or the updated shard for an insert or delete."""
    shard = DigestShard()
    handlers = {_ENTRY: shard.restore, _INSERT: shard.insert, _DELETE: shard.delete}
    for kind, *fields, _ in rows:
        entry = DigestEntry(*fields)
        if kind == _FILTER:
            shard.filter = CuckooFilter.from_bytes(entry.content)
        elif kind != _FIND:
            handlers[kind](entry)
        elif found := shard.find(entry):
            # Several tasks may look up the same text, so delete the entry to emit it only once.
            shard.delete(found)
            yield _ENTRY, *found, number
    if request != _FIND:
        yield _FILTER, None, shard.filter.to_bytes(), None, None, None, number
        yield from ((_ENTRY, *entry, number) for entry in shard)


def _batch_to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(rows: Iterable[tuple]) -> Batches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_ROWS)
