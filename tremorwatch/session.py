"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Library-specific session settings. They affect performance only, never results.
BROADCAST_ROWS = "spark.tremorwatch.broadcastRows"
MIN_BLOCK_ROWS = "spark.tremorwatch.minBlockRows"
MAX_BLOCK_ROWS = "spark.tremorwatch.maxBlockRows"
PLAYBACK_ROWS_PER_CORE = "spark.tremorwatch.playbackRowsPerCore"
_DEFAULTS = {
    BROADCAST_ROWS: 500_000,
    MIN_BLOCK_ROWS: 5_000,
    MAX_BLOCK_ROWS: 20_000_000,
    PLAYBACK_ROWS_PER_CORE: 1_000_000,
}

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has column statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended performance settings, which don't affect results."""
    builder = SparkSession.builder.appName("tremorwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library-specific session setting, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tremorwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for one run's tables and checkpoints."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that reads benefit from column pruning."""
    spark = rows.sparkSession
    path = new_work_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_unused_resources(spark: SparkSession) -> None:
    """Free the shuffle files, broadcasts and memory still held by completed steps.

    Spark only cleans up once their plans are garbage collected, which can take half an hour.
    Native memory used to compile them stays resident until the native heap is trimmed, which not
    every JVM supports.
    """
    jvm = spark.sparkContext._jvm
    jvm.System.gc()
    with suppress(Py4JError):
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        mbean_server.invoke(mbean_name, "systemTrimNativeHeap", None, None)


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold, assuming narrow rows."""
    return row_count <= get_setting(spark, BROADCAST_ROWS)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small. Larger ones use a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows.sparkSession, row_count) else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and count the narrow side of a join, so that it is broadcast if it is small.

    Adaptive query execution would also broadcast it, but only after shuffling the large side.
    """
    lookup_df = materialize(rows)
    return broadcast_if_small(lookup_df, lookup_df.count())


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. A failure is raised only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block so that multiple writes can reuse them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. The change is session-wide, so it must not affect results."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when Spark can't estimate the work from shuffle size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
