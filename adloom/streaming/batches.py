"""Exactly-once streaming writes to the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adloom.functions.sql import aliased_columns
from adloom.operators.rows import collect_distinct_values, union_by_name, with_columns
from adloom.session import settings, temporary_scratch
from adloom.storage.warehouse import Transaction, Warehouse
from adloom.tables import Table

# Session config key for the trigger interval. By default, micro-batches run back to back.
TRIGGER_INTERVAL = "spark.adloom.triggerInterval"

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per
# file rename. This one uses the native rename, which is equally atomic.
_MOUNTED_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def write_batches(
    df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch in its own transaction.

    Spark commits a batch's offsets only after the transaction. If the query stops in between, the
    batch is replayed, and the transaction's commit marker prevents a duplicate write.
    """
    checkpoint_dir = f"{warehouse.checkpoints}/{query_name}"
    # Batch ids restart at 0 with a new checkpoint. The generation id prevents collisions.
    generation_id = warehouse.remember(
        f"{checkpoint_dir}/generation", lambda: uuid.uuid4().hex[:8]
    )

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        txn_name = f"{query_name}-{generation_id}-batch-{batch_id}"
        if warehouse.parts.has_finished(txn_name):
            # Stateful operators commit their state only when the batch is evaluated.
            batch.write.save(format="noop", mode="append")
            return
        with temporary_scratch(warehouse.spark), warehouse.step(txn_name) as txn:
            write_batch(txn, batch)

    spark = df.sparkSession
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(processingTime=spark.conf.get(TRIGGER_INTERVAL, "0 seconds"))
        .foreachBatch(write_idempotently)
    )
    with settings(spark, _MOUNTED_FS_CONF if warehouse.files.scheme == "file" else {}):
        return writer.start(checkpointLocation=_progress_dir(warehouse, query_name))


def append_batches(df: DataFrame, warehouse: Warehouse, table: Table) -> StreamingQuery:
    """Start a query that appends the stream to `table`."""
    return write_batches(
        df, warehouse, table.name, lambda txn, batch: txn.append(table, batch)
    )


def read_state(warehouse: Warehouse, query_name: str) -> DataFrame | None:
    """Read the `key` and `value` columns from the state store of a query's last stateful operator.

    Returns None until the first batch commits. The state is not modified, so results can include
    open windows while the stream continues to update them.
    """
    checkpoint_dir = _progress_dir(warehouse, query_name)
    batch_ids = [
        int(name)
        for name in warehouse.files.names(f"{checkpoint_dir}/commits")
        if name.isdigit()
    ]
    if not batch_ids:
        return None
    return warehouse.spark.read.load(
        checkpoint_dir, "statestore", batchId=max(batch_ids)
    )


def add_counts(txn: Transaction, table: Table, counts: DataFrame) -> DataFrame:
    """Add `counts` to a partitioned table's stored counts by key, and return the updated totals."""
    txn.cache(counts)
    stored = txn.warehouse.read(table, collect_distinct_values(counts, table.split.sql))
    sum_exprs = {
        name: f"sum({name})" for name in table.columns if name not in table.key
    }
    by_key = union_by_name([stored, with_columns(counts, is_new="true")]).groupBy(
        *table.key
    )
    totals = txn.cache(
        by_key.agg(*aliased_columns(**sum_exprs, is_new="max(is_new)")).where("is_new")
    )
    txn.upsert(table, totals)
    return totals.drop("is_new")


def _progress_dir(warehouse: Warehouse, query_name: str) -> str:
    return f"{warehouse.root}/{warehouse.checkpoints}/{query_name}/progress"
