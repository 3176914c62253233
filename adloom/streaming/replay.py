"""Backfills: run a streaming job incrementally over rows added to stored tables.

A file stream reads files in the order they appear, but a table's files aren't ordered by arrival.
Each run therefore writes the rows not seen by earlier runs into one directory per batch. Moving a
directory into the stream's input directory (the inbox) makes all of its files visible at once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adloom.functions.sql import comma_separated, aliased_columns
from adloom.functions.time import time_literal
from adloom.operators.rows import union_with_label, with_columns
from adloom.operators.skew import hot_keys_by_size, join_salted
from adloom.session import (
    estimated_bytes,
    create_literal_df,
    materialize,
    settings,
    get_shuffle_partitions,
    repartition_for_parallelism,
    estimate_task_count,
    write_parquet,
)
from adloom.storage.progress import IncrementalBatch, read_new_rows
from adloom.storage.warehouse import Warehouse
from adloom.streaming.batches import TRIGGER_INTERVAL
from adloom.tables import STRING, Table

log = logging.getLogger(__name__)

BATCH = "batch_number"

_SOURCE_TABLE_COLUMN = "table_name"
# Cap the batch count, because the planner treats input of unknown size as effectively infinite.
_MAX_BATCHES = 10_000


@dataclass(frozen=True)
class Pace:
    """Controls how new input is batched and, optionally, how many batches a run processes.

    Input is split into at least `min_batches`, or more if needed to limit each batch to about
    `bytes_per_partition` per shuffle partition. This bounds the data held by each task.
    """

    min_batches: int = 3
    bytes_per_partition: int = 32 << 20
    stop_after: int | None = None

    def batches_for(self, rows: DataFrame) -> int:
        batch_bytes = self.bytes_per_partition * get_shuffle_partitions(
            rows.sparkSession
        )
        required_batches = estimated_bytes(rows) // batch_bytes + 1
        return max(self.min_batches, min(required_batches, _MAX_BATCHES))


# Assigns each row a batch number in the `BATCH` column.
Batcher = Callable[[DataFrame, Pace], DataFrame]


def batch_by_arrival(arrival_column: str) -> Batcher:
    """Return a batcher that assigns similarly sized batches, ordered by `arrival_column`."""

    def assign_batches(rows: DataFrame, pace: Pace) -> DataFrame:
        n_batches = pace.batches_for(rows)
        batch_expr = _batch_number_expr(rows, arrival_column, n_batches)
        return with_columns(
            repartition_for_parallelism(rows, n_batches), **{BATCH: batch_expr}
        )

    return assign_batches


def by_arrival_of_files(rows: DataFrame, pace: Pace) -> DataFrame:
    """Assign batches by `received_at`, putting all lines of a file in its earliest line's batch."""
    batched = batch_by_arrival("received_at")(rows, pace)
    lines = batched.where("file_id IS NOT NULL")
    file_aggregates = aliased_columns(**{BATCH: f"min({BATCH})"}, n_lines="count(*)")
    files = materialize(lines.groupBy("file_id").agg(*file_aggregates), "files")
    hot_keys = hot_keys_by_size("file_id", files, "n_lines")
    rebatched_lines = join_salted(lines.drop(BATCH), files.drop("n_lines"), hot_keys)
    return batched.where("file_id IS NULL").unionByName(rebatched_lines)


class OrderingRequirement(NamedTuple):
    """Declares that a job needs its input ordered by `arrival`, e.g. because it uses a watermark.

    If new rows are older than previously ingested ones, its `outputs` are rebuilt from scratch.
    """

    arrival: str
    outputs: Sequence[Table]


class _ReplayInput(NamedTuple):
    """Persisted state of a backfill's input.

    `deliveries` lists the subdirectories of `folder` that hold batches, one per run with new
    input. `newest` is the latest arrival time among them.
    """

    folder: str
    deliveries: Sequence[str] = ()
    newest: str = ""

    def inbox(self, warehouse: Warehouse) -> str:
        warehouse.files.make_folder(path := f"{warehouse.root}/{self.folder}/inbox")
        return path

    def waiting(self, warehouse: Warehouse) -> list[str]:
        """Return the paths of batches not yet moved to the inbox, in processing order."""
        batch_paths = []
        for delivery_id in self.deliveries:
            path = f"{warehouse.root}/{self.folder}/{delivery_id}"
            batch_numbers = [
                int(name.partition("=")[2]) for name in warehouse.files.names(path)
            ]
            batch_paths += [
                f"{path}/{BATCH}={number}" for number in sorted(batch_numbers)
            ]
        return batch_paths


@dataclass(frozen=True)
class Backfill:
    """A named backfill job. `start` starts its queries from one stream per table and a warehouse."""

    name: str
    tables: Sequence[Table]
    cut: Batcher
    start: Callable[..., StreamingQuery | Sequence[StreamingQuery]]
    in_order: OrderingRequirement | None = None

    def run(self, warehouse: Warehouse, pace: Pace = Pace()) -> Warehouse:
        """Run the job on unprocessed rows and return the warehouse with the job's checkpoints."""
        replay_input = self._take_new_rows(warehouse, pace)
        job_warehouse = warehouse.with_checkpoints(f"{replay_input.folder}/checkpoints")
        inbox = replay_input.inbox(warehouse)
        pending = replay_input.waiting(warehouse)
        files = warehouse.files
        queries = self._start(
            job_warehouse, inbox, files.size(pending[0]) if pending else 0
        )
        try:
            _process_new_files(queries)
            for batch_path in pending[: pace.stop_after]:
                files.rename(batch_path, f"{inbox}/{uuid.uuid4().hex}")
                _process_new_files(queries)
        finally:
            for query in queries:
                query.stop()
        return job_warehouse

    @property
    def _schema(self) -> StructType:
        types = {
            name: data_type
            for table in self.tables
            for name, data_type in table.types.items()
        }
        return Table(self.name, {_SOURCE_TABLE_COLUMN: STRING, **types}).schema

    def _take_new_rows(self, warehouse: Warehouse, pace: Pace) -> _ReplayInput:
        """Write any new rows to a new delivery directory, partitioned by batch number."""
        new_dir = f"_backfills/{self.name}/{uuid.uuid4().hex[:8]}"
        replay_input = _ReplayInput(*warehouse.note(self.name) or [new_dir])
        increments = {
            table: read_new_rows(warehouse, table, self.name) for table in self.tables
        }
        if not any(increment.has_changed for increment in increments.values()):
            return replay_input
        rows = union_with_label(
            _SOURCE_TABLE_COLUMN,
            {
                t.name: self._new(warehouse, replay_input, t, increment)
                for t, increment in increments.items()
            },
        )
        with warehouse.step(f"take-{self.name}") as txn:
            min_arrival, max_arrival = self._arrivals(rows) or (
                replay_input.newest,
                replay_input.newest,
            )
            if min_arrival < replay_input.newest:
                log.warning(
                    "%s starts anew, since rows of %s have come late",
                    self.name,
                    min_arrival,
                )
                rows = rows.unionByName(self._taken(warehouse, replay_input))
                replay_input = _ReplayInput(new_dir, (), replay_input.newest)
                for table in self.in_order.outputs:
                    txn.replace(
                        table, create_literal_df(warehouse.spark, [], table.schema)
                    )
            delivery_id = uuid.uuid4().hex
            path = f"{warehouse.root}/{replay_input.folder}/{delivery_id}"
            write_parquet(self.cut(rows, pace), path, folder_by=BATCH)
            deliveries = [*replay_input.deliveries, delivery_id]
            replay_input = _ReplayInput(
                replay_input.folder, deliveries, max(replay_input.newest, max_arrival)
            )
            txn.note(self.name, replay_input)
            for increment in increments.values():
                increment.progress.save(txn)
        return replay_input

    def _new(
        self,
        warehouse: Warehouse,
        replay_input: _ReplayInput,
        table: Table,
        increment: IncrementalBatch,
    ) -> DataFrame:
        """Return a table's new rows, diffing against ingested rows if its files were rewritten."""
        if not increment.from_start or not replay_input.deliveries:
            return increment.rows
        ingested = _select_table_rows(table, self._taken(warehouse, replay_input))
        return materialize(increment.rows.exceptAll(ingested), "new-rows")

    def _taken(self, warehouse: Warehouse, replay_input: _ReplayInput) -> DataFrame:
        reader = warehouse.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            replay_input.inbox(warehouse), *replay_input.waiting(warehouse)
        )

    def _arrivals(self, rows: DataFrame) -> tuple[str, str] | None:
        """Return the min and max arrival as sortable strings, if the job requires ordered input."""
        if not self.in_order:
            return None
        bounds = [f"string({agg}({self.in_order.arrival}))" for agg in ("min", "max")]
        return rows.selectExpr(*bounds).dropna().first()

    def _start(
        self, warehouse: Warehouse, inbox: str, batch_bytes: int
    ) -> list[StreamingQuery]:
        spark = warehouse.spark
        spark_conf = {
            TRIGGER_INTERVAL: "0 seconds",
            # Rows held back by a watermark are read from state, so no-data batches aren't needed.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # Spark never coalesces state store partitions, and each writes files in every batch.
            "spark.sql.shuffle.partitions": warehouse.remember(
                f"{warehouse.checkpoints}/partitions",
                lambda: str(
                    estimate_task_count(batch_bytes, get_shuffle_partitions(spark))
                ),
            ),
        }
        stream = spark.readStream.schema(self._schema).parquet(
            inbox, recursiveFileLookup=True
        )
        with settings(spark, spark_conf):
            queries = self.start(
                *(_select_table_rows(table, stream) for table in self.tables), warehouse
            )
        return [queries] if isinstance(queries, StreamingQuery) else list(queries)


def _select_table_rows(table: Table, rows: DataFrame) -> DataFrame:
    return rows.where(f"{_SOURCE_TABLE_COLUMN} = '{table.name}'").select(*table.columns)


def _batch_number_expr(rows: DataFrame, arrival_column: str, n_batches: int) -> str:
    fractions = comma_separated(i / n_batches for i in range(1, n_batches + 1))
    quantiles = (
        f"approx_percentile({arrival_column}, array({fractions}), {30 * n_batches})"
    )
    boundaries = (rows.selectExpr(quantiles).first()[0] or [])[:-1]
    boundaries_expr = f"CAST(array({comma_separated(map(time_literal, boundaries))}) AS array<timestamp_ntz>)"
    return f"size(filter({boundaries_expr}, batch_end -> {arrival_column} > batch_end))"


def _process_new_files(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        # Wait twice: the first call may return after a listing that began before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
