"""Spark session utilities: shared scratch space, parallelism and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Minimum compressed input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 512 << 10
# At or above this input size per core, file splits keep all cores busy without a repartition.
_TARGET_BYTES_PER_CORE = 4 << 20

# Thread-local Spark property holding the directory of the active `temporary_scratch` block.
_SCRATCH_CONF_KEY = "adloom.scratch"

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "adloom", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the settings that the jobs are tuned for. All settings are optional."""
    default_conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**default_conf, **(extra_conf or {})}).getOrCreate()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting unset. It then gets a temporary folder, which lasts
    as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    root = sc.getLocalProperty(_SCRATCH_CONF_KEY) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        temp_dir = tempfile.mkdtemp(prefix="adloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/adloom-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and its child threads, and delete it on exit."""
    sc = spark.sparkContext
    scratch_dir = scratch_folder(spark, "temporary")
    previous_dir = sc.getLocalProperty(_SCRATCH_CONF_KEY)
    sc.setLocalProperty(_SCRATCH_CONF_KEY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_CONF_KEY, previous_dir)
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def write_parquet(rows: DataFrame, path: str, folder_by: str | None = None) -> None:
    """Write Parquet to a new directory with no `_SUCCESS` marker, since callers track completion."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=folder_by)


def materialize(rows: DataFrame, label: str, folder_by: str | None = None) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so later joins broadcast the result only if it is small.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    write_parquet(rows, path, folder_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count, which only reads the Parquet footers."""
    materialized = materialize(rows, label)
    return materialized, materialized.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk for reuse within the block, and unpersist on exit."""
    # Without this a small cached result keeps every shuffle partition, and writes a file for each.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def estimate_task_count(n_bytes: int, max_tasks: int) -> int:
    """Estimate the number of tasks for `n_bytes` of compressed input, capped at `max_tasks`."""
    return min(n_bytes // _MIN_TASK_BYTES + 1, max_tasks)


def repartition_for_parallelism(rows: DataFrame, n_batches: int = 1) -> DataFrame:
    """Repartition an input with few file splits before expensive per-row work, such as parsing.

    An input large enough to use all cores in each of its `n_batches` is returned without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(rows)
    n_tasks = estimate_task_count(n_bytes, cores)
    if n_tasks == 1 or n_bytes >= n_batches * cores * _TARGET_BYTES_PER_CORE:
        return rows
    return rows.repartition(n_tasks)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Holds a lock, so keep the block short."""
    with _settings_lock:
        previous_conf = {name: spark.conf.get(name, None) for name in values}
        for name, value in values.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with config overrides, to isolate long-running work from other threads."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for name, value in {**inherited_conf, **values}.items():
        new_session.conf.set(name, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def inherit_job_group(
    spark: SparkSession, action: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap `action` so that another thread runs it under this thread's job group and tags."""
    return inheritable_thread_target(spark)(action)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently, so none waits on another's stragglers."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inherit_job_group(spark, action), item) for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as log entries, without starting Python workers."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    df = spark.createDataFrame(table, schema)
    return df.coalesce(1) if table.num_rows else df
