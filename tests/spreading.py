"""Helpers for measuring partition skew, rows read and shuffle size on small datasets."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.operators.skew import HOT_KEY_ROWS_CONF


def large_scale_session(spark: SparkSession, hot_key_rows: int) -> SparkSession:
    """Create a session with auto-broadcast, AQE partition coalescing and AQE skew joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_ROWS_CONF, str(hot_key_rows))
    return session


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows an action reads using Spark's event log. A cached batch counts as one row."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files an action leaves on disk in a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for local_dir in disk_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
