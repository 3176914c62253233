"""A directory of Parquet tables with crash-safe, transactional writes.

Plain Parquet has no MERGE, and overwriting a directory loses data if the job fails, so nothing here
is overwritten or deleted. Jobs use transactions, whose writes go to new directories and commit
atomically (see `parts`). Upserts are copy-on-write: they replace the affected date or ID range
partitions, so every read is a plain scan.

Only one job may write to a table at a time.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import any_of, is_in, aliased_columns
from adloom.operators.rows import (
    collect_distinct_values,
    union_by_name,
    with_columns,
    null_safe_anti_join,
)
from adloom.operators.sieve import should_prefilter, prefilter_by_keys
from adloom.session import (
    cached,
    inherit_job_group,
    create_literal_df,
    materialize,
    scratch_folder,
    clone_session,
    is_broadcastable,
    write_parquet,
)
from adloom.storage.files import FileSystem
from adloom.storage.parts import (
    ADDS,
    COMMIT_MARKERS_DIR,
    REPLACES,
    Attempt,
    Part,
    Parts,
)
from adloom.tables import Table, partition_by_id_range

log = logging.getLogger(__name__)

# Values of a table's partition column, such as dates.
PartitionValues = Collection[date | int | None]

_TABLE_DEFINITION_FILE = "_table.json"
# Manifest in each part of a partitioned table: maps each partition to its part as of that commit.
_PARTITIONS_FILE = "_splits.json"
_NOTES, _NOTE = "_notes", "note.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Above this many ranges, the filter costs more than it saves by skipping row groups.
_MAX_PUSHED_RANGES = 64
# Upserts compact files below this size with the new rows, so small files don't accumulate.
_SMALL_FILE_BYTES = 1 << 20
# Each task sorts the existing rows it copies, which take about ten times this size in memory.
_COPY_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}
# Spark's V2 Parquet reader computes counts from file footers without scanning rows.
_COUNT_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Warehouse:
    """The tables stored under `root`.

    `base_dir` is an optional directory of `<table>.parquet` datasets with the tables' initial data.
    They are read in place and never modified. The warehouse persists the base location.
    """

    def __init__(
        self, spark: SparkSession, root: str, base_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self.parts = Parts(self.files, self.root)
        self.checkpoints = "_checkpoints"
        requested_base = (
            FileSystem(spark, base_dir).absolute(base_dir) if base_dir else ""
        )
        self.base = self.remember("_base", lambda: requested_base)
        if requested_base and requested_base != self.base:
            raise ValueError(
                f"the warehouse {root} starts from '{self.base}', not from '{base_dir}'"
            )
        self.files.make_folder(f"{self.root}/{COMMIT_MARKERS_DIR}")

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return FileSystem(spark, root).exists(f"{root}/{COMMIT_MARKERS_DIR}")

    def with_checkpoints(self, checkpoint_dir: str) -> Warehouse:
        """Return a handle to the same tables with a different streaming checkpoint directory."""
        clone = copy.copy(self)
        clone.checkpoints = checkpoint_dir
        return clone

    def with_settings(self, conf: Mapping[str, str]) -> Warehouse:
        """Return a handle to the same tables that uses a separate session with `conf` applied."""
        clone = copy.copy(self)
        clone.spark = clone_session(self.spark, conf)
        return clone

    def remember(self, name: str, value_factory: Callable[[], str]) -> str:
        """Return a short write-once string, computing and persisting it on first access."""
        path = f"{self.root}/{name}"
        if not self.files.exists(path):
            self.files.write_text(path, value_factory())
        return self.files.read_text(path)

    def note(self, name: str) -> Any:
        """Return the latest metadata committed under `name`, such as a checkpoint, or None."""
        return self._last_json(f"{_NOTES}/{name}", _NOTE)

    def create(self, *tables: Table) -> None:
        """Create the tables that are missing. Raise if one exists with another definition."""
        for table in tables:
            definition = self.remember(
                f"{table.name}/{_TABLE_DEFINITION_FILE}", table.to_json
            )
            if definition != table.to_json():
                raise ValueError(
                    f"the table {table.name} exists with another definition: {definition}"
                )

    def tables(self) -> list[Table]:
        """Return all created tables, sorted by name."""
        paths = [
            f"{self.root}/{name}/{_TABLE_DEFINITION_FILE}"
            for name in self.files.names(self.root)
        ]
        return [
            Table.from_json(self.files.read_text(p))
            for p in paths
            if self.files.exists(p)
        ]

    def read(
        self, table: Table, partitions: PartitionValues | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or selected `partitions`, unaffected by later commits."""
        if table.split:
            return self._read_splits(table, partitions)
        parts = self.parts.live(table.name)
        written_df = self.scan(table, [part.path for part in parts])
        base_path = (
            None if parts and parts[0].mode == REPLACES else self.base_path(table)
        )
        if not base_path:
            return written_df
        base_df = self.scan(table, [base_path], base_path)
        return base_df.unionByName(written_df) if parts else base_df

    def read_written(self, table: Table) -> DataFrame:
        """Read the rows committed to an unpartitioned table, without scanning its base dataset."""
        return self.scan(table, [part.path for part in self.parts.live(table.name)])

    def count(self, table: Table) -> int:
        """Return the table's current row count without reading any columns."""
        return self.with_settings(_COUNT_PUSHDOWN_CONF).read(table).count()

    def lookup(
        self, table: Table, lookup_df: DataFrame, exact: bool = True
    ) -> DataFrame:
        """Return rows whose key is in `lookup_df`. The table must have a single integer key.

        Files are sorted by key, so the scan skips data outside the requested key ranges. The rest
        is prefiltered before any shuffle. If `exact` is false, non-matching rows are kept when
        removing them would need a shuffle, which suits callers that join on the key anyway.
        """
        (key,) = table.key
        if not self.version(table) and not self.base_path(table):
            return self.read(table)
        partition_spec = partition_by_id_range(key)
        bounds = aliased_columns(low=f"min({key})", high=f"max({key})")
        keys_df = lookup_df.select(key).dropna()
        ranges = (
            keys_df.groupBy(*aliased_columns(number=partition_spec.sql))
            .agg(*bounds, *aliased_columns(n="count(*)"))
            .collect()
        )
        existing_df = self.read(
            table, [r.number for r in ranges] if table.split == partition_spec else None
        )
        if len(ranges) <= _MAX_PUSHED_RANGES:
            existing_df = existing_df.where(
                any_of(f"{key} >= {r.low} AND {key} <= {r.high}" for r in ranges)
            )
        candidates_df = prefilter_by_keys(
            existing_df, keys_df, [key], n_others=sum(r.n for r in ranges)
        ).candidates
        if exact or is_broadcastable(keys_df.distinct()):
            return candidates_df.join(keys_df.distinct(), key, "left_semi")
        return candidates_df

    def follow(self, table: Table) -> DataFrame:
        """Stream the rows appended to a table. Only committed transactions are visible."""
        self.create(table)
        append_glob = f"{self.root}/{table.name}/part=?????????-{ADDS}-*"
        reader = self.spark.readStream.schema(table.schema)
        return reader.parquet(append_glob, recursiveFileLookup=True)

    def scan(
        self, table: Table, paths: Sequence[str], base_path: str | None = None
    ) -> DataFrame:
        """Read files or directories under `base_path`, which defaults to the table directory."""
        return self._scan(table, paths, base_path).select(*table.columns)

    def base_path(self, table: Table) -> str | None:
        """Return the path of the table's base dataset, if it has one."""
        path = f"{self.base}/{table.name}.parquet"
        return path if self.base and FileSystem(self.spark, path).exists(path) else None

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def version(self, table: Table) -> str | None:
        """Return the token of the last transaction that wrote to the table, if any."""
        parts = self.parts.finished(table.name)
        return parts[-1].attempt.token if parts else None

    def finished_steps(self) -> set[str]:
        """Return the names of all committed transactions, for auditing."""
        return set(
            filter(
                self.parts.has_finished,
                self.files.names(f"{self.root}/{COMMIT_MARKERS_DIR}"),
            )
        )

    @contextmanager
    def step(self, name: str) -> Iterator[Transaction]:
        """Open a transaction whose writes run concurrently and commit atomically on exit."""
        with ExitStack() as caches, ThreadPoolExecutor(max_workers=16) as pool:
            txn = Transaction(self, Attempt.at(name), pool, caches)
            yield txn
            staged_parts = txn.wait()
        self.parts.publish(txn.attempt, staged_parts)

    def compact(self, table: Table) -> bool:
        """Compact a table with appends into evenly sized files. Return whether it was rewritten."""
        if table.split or all(
            part.mode == REPLACES for part in self.parts.live(table.name)
        ):
            return False
        with self.step(f"compact-{table.name}") as txn:
            txn.replace(table, self.read(table).hint("rebalance"))
        return True

    def superseded_folders(self, table: Table) -> list[str]:
        """List the table's directories that no future read needs, for a retention job to delete."""
        obsolete_paths = [
            staged_part.draft for staged_part in self.parts.abandoned(table.name)
        ]
        parts = self.parts.finished(table.name)
        if not table.split:
            return obsolete_paths + [
                part.path for part in parts[: -len(self.parts.live(table.name))]
            ]
        manifest = self.split_holders(table) or {}
        for part in parts[:-1]:
            if part.name not in manifest.values():
                obsolete_paths.append(part.path)
                continue
            partition_dirs = [
                name for name in self.files.names(part.path) if "=" in name
            ]
            obsolete_paths += [
                f"{part.path}/{name}"
                for name in partition_dirs
                if manifest.get(name) != part.name
            ]
        return obsolete_paths

    def split_holders(self, table: Table) -> dict[str, str] | None:
        """Map each partition directory to its part. Return None before the table's first write."""
        return self._last_json(table.name, _PARTITIONS_FILE)

    def _last_json(self, directory: str, filename: str) -> Any:
        parts = self.parts.finished(directory)
        return (
            json.loads(self.files.read_text(f"{parts[-1].path}/{filename}"))
            if parts
            else None
        )

    def _read_splits(
        self, table: Table, partitions: PartitionValues | None
    ) -> DataFrame:
        manifest = self.split_holders(table)
        if manifest is None and (base_path := self.base_path(table)):
            df = self._scan(table, [base_path], base_path)
            partition_expr = table.split.sql
        else:
            requested_dirs = (
                manifest or {}
                if partitions is None
                else _partition_dirs(table, partitions)
            )
            relative_paths = [
                f"{part}/{name}"
                for name, part in (manifest or {}).items()
                if name in requested_dirs
            ]
            df = self._scan(
                table, [f"{self.root}/{table.name}/{path}" for path in relative_paths]
            )
            partition_expr = table.split.column
        filtered_df = (
            df if partitions is None else df.where(is_in(partition_expr, partitions))
        )
        return filtered_df.select(*table.columns)

    def _scan(
        self, table: Table, paths: Sequence[str], base_path: str | None = None
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], table.stored_schema)
        reader = self.spark.read.schema(table.stored_schema)
        if list(paths) != [base_path]:
            reader = reader.option("basePath", base_path or f"{self.root}/{table.name}")
        return reader.parquet(*paths)


class Transaction:
    """The writes in one `Warehouse.step`, at most one per table. Each write starts immediately."""

    def __init__(
        self,
        warehouse: Warehouse,
        attempt: Attempt,
        pool: ThreadPoolExecutor,
        caches: ExitStack,
    ) -> None:
        self.warehouse = warehouse
        self.attempt = attempt
        self._writes: dict[str, Future[Part]] = {}
        self._pool = pool
        self._caches = caches

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache `df` until the transaction ends, so multiple writes can reuse it."""
        self._caches.enter_context(cached(df))
        df.select().write.save(format="noop", mode="append")
        return df

    def note(self, name: str, value: Any) -> None:
        """Save a small JSON metadata value atomically with the transaction's data."""
        payload = json.dumps(value)
        fs = self.warehouse.files
        self._start(
            f"{_NOTES}/{name}",
            REPLACES,
            lambda part: fs.write_text(f"{part.draft}/{_NOTE}", payload),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        if table.key or table.split:
            raise ValueError(
                f"the table {table.name} is keyed or split, and takes no appends"
            )
        self._start(table.name, ADDS, lambda part: self._write(part, table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: PartitionValues | None = None
    ) -> None:
        """Replace the table with `df`, or only `partitions`, which must cover every row of `df`."""
        self._start(
            table.name, REPLACES, lambda part: self._write(part, table, df, partitions)
        )

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        keep: str = "true",
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert `updates_df` into a keyed table. The input must have one row per key.

        A row that fails the `keep` predicate acts as a delete for its key. `updates_df` is read
        multiple times, so it should be cached or materialized.

        Callers that have already looked up the existing rows for these keys can pass them as
        `replaced` to skip the lookup. Only the key and the partitioning source columns are needed.
        """
        if not table.key:
            raise ValueError(f"the table {table.name} has no key")

        def write_merged(part: Part) -> None:
            replaced_keys_df = self._replaced_keys(table, updates_df, replaced)
            partitions = self._touched_splits(table, updates_df, replaced_keys_df)
            to_rebalance_df, prepartitioned_df = self._staying(
                table, updates_df, replaced_keys_df, partitions
            )
            new_df = _cast_to_schema(updates_df.where(keep), table)
            self._write(
                part,
                table,
                to_rebalance_df.unionByName(new_df),
                partitions,
                prepartitioned_df,
            )

        self._start(table.name, REPLACES, write_merged)

    def wait(self) -> list[Part]:
        """Wait for all submitted writes. Raise if any failed."""
        return [future.result() for future in self._writes.values()]

    def _start(
        self, directory: str, mode: str, write_fn: Callable[[Part], None]
    ) -> None:
        if directory in self._writes:
            raise ValueError(f"this step has written to {directory} already")

        def stage_part() -> Part:
            part = self.warehouse.parts.new(directory, mode, self.attempt)
            write_fn(part)
            return part

        self._writes[directory] = self._pool.submit(
            inherit_job_group(self.warehouse.spark, stage_part)
        )

    def _replaced_keys(
        self, table: Table, updates_df: DataFrame, known_matches_df: DataFrame | None
    ) -> DataFrame | None:
        """Return the existing keys being replaced, with `_split` if rows can change partition.

        The lookup only runs in that case. Otherwise return `known_matches_df`, which may be None.
        """
        if (
            not table.split
            or not table.split.rows_move
            or not self.warehouse.version(table)
        ):
            return known_matches_df
        (key,) = table.key
        key_and_partition = [key, *aliased_columns(_split=table.split.sql)]
        if known_matches_df is not None:
            return known_matches_df.select(*key_and_partition)
        # Lookups never match null keys, but an upsert must replace those too.
        null_key_df = _cast_to_schema(updates_df.where(f"{key} IS NULL"), table)
        matched_df = union_by_name(
            [self.warehouse.lookup(table, updates_df), null_key_df]
        )
        return materialize(matched_df.select(*key_and_partition), "replaced")

    def _touched_splits(
        self, table: Table, updates_df: DataFrame, replaced: DataFrame | None
    ) -> PartitionValues | None:
        """Return the partitions that gain or lose rows, or None to rewrite the whole table.

        A table's first write copies in its entire base dataset.
        """
        if not table.split or not self.warehouse.version(table):
            return None
        affected_df = updates_df.select(*aliased_columns(split=table.split.sql))
        if table.split.rows_move:
            affected_df = affected_df.union(replaced.select("_split"))
        return collect_distinct_values(affected_df, "split")

    def _staying(
        self,
        table: Table,
        updates_df: DataFrame,
        replaced: DataFrame | None,
        partitions: PartitionValues | None,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the unchanged rows as a pair: rows to rebalance, and any already partitioned.

        The latter come from large files in their partition's directory and are copied without a
        shuffle.
        """
        existing_df = self.warehouse.read(table, partitions)
        to_remove_df = updates_df if replaced is None else replaced
        if not should_prefilter(existing_df, matches_are_known=replaced is not None):
            return null_safe_anti_join(existing_df, to_remove_df, table.key), None
        if not table.split or not self.warehouse.version(table):
            candidates_df, unmatched_df = prefilter_by_keys(
                existing_df, updates_df, table.key, unwanted=replaced
            )
            return (
                null_safe_anti_join(candidates_df, to_remove_df, table.key).unionByName(
                    unmatched_df
                ),
                None,
            )
        copy_warehouse = copy.copy(self.warehouse)
        copy_warehouse.spark = clone_session(copy_warehouse.spark, _COPY_CONF)
        is_small_file = f"_metadata.file_size < {_SMALL_FILE_BYTES}"
        flagged_df = with_columns(
            copy_warehouse.read(table, partitions), _is_small=is_small_file
        )
        candidates_df, unmatched_df = prefilter_by_keys(
            flagged_df, updates_df, table.key, unwanted=replaced
        )
        to_rebalance_df = union_by_name(
            [
                null_safe_anti_join(candidates_df, to_remove_df, table.key),
                unmatched_df.where("_is_small"),
            ]
        )
        return to_rebalance_df.drop("_is_small"), unmatched_df.where(
            "NOT _is_small"
        ).drop("_is_small")

    def _write(
        self,
        part: Part,
        table: Table,
        df: DataFrame,
        partitions: PartitionValues | None = None,
        prepartitioned_df: DataFrame | None = None,
    ) -> None:
        warehouse = self.warehouse
        warehouse.create(table)
        if not table.split:
            write_parquet(_cast_to_schema(df, table), part.draft)
            return
        partition_col = table.split.column
        if partitions is None or partitions:
            # Rebalancing colocates each partition's rows, but splits those too large for one task.
            partitioned_df = _with_partition_column(df, table).hint(
                "rebalance", partition_col
            )
            if prepartitioned_df is not None:
                partitioned_df = partitioned_df.unionByName(
                    _with_partition_column(prepartitioned_df, table)
                )
            sorted_df = partitioned_df.sortWithinPartitions(
                partition_col, *table.sort_by, *table.key
            )
            write_parquet(sorted_df, part.draft, partition_col)
        previous_manifest = (
            {} if partitions is None else warehouse.split_holders(table) or {}
        )
        replaced_dirs = _partition_dirs(table, partitions or ())
        manifest = {
            name: part_name
            for name, part_name in previous_manifest.items()
            if name not in replaced_dirs
        }
        manifest |= {
            name: part.name for name in warehouse.files.names(part.draft) if "=" in name
        }
        warehouse.files.write_text(
            f"{part.draft}/{_PARTITIONS_FILE}", json.dumps(manifest)
        )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from `df` and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in table.types.items()
        ]
    )


def _with_partition_column(df: DataFrame, table: Table) -> DataFrame:
    """Apply `_cast_to_schema` and add the table's partition column."""
    return with_columns(
        _cast_to_schema(df, table), **{table.split.column: table.split.sql}
    )


def _partition_dirs(table: Table, partitions: PartitionValues) -> set[str]:
    return {
        f"{table.split.column}={_NULL_PARTITION if value is None else value}"
        for value in partitions
    }


def open_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the output warehouse for a job that reads `data_dir`.

    If `data_dir` is a warehouse, it is used directly. Otherwise it provides the base datasets, and
    writes go to `warehouse_dir`, which defaults to a new scratch directory.
    """
    if not FileSystem(spark, data_dir).exists(data_dir):
        raise FileNotFoundError(f"there is no folder {data_dir}")
    if Warehouse.exists(spark, data_dir):
        if warehouse_dir not in (None, data_dir):
            raise ValueError(f"the warehouse {data_dir} cannot be the base of another")
        return Warehouse(spark, data_dir)
    if not warehouse_dir:
        warehouse_dir = scratch_folder(spark, "warehouse")
        log.info(
            "no warehouse was named, so the tables are written to %s", warehouse_dir
        )
    return Warehouse(spark, warehouse_dir, data_dir)
