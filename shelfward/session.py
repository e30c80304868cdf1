"""Spark session configuration and utilities shared across jobs."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Performance tuning only; these settings do not affect results.
_TUNING_CONFIG = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Item rows are small but expensive to process, so coalesce partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Collected arrays hold only a few months or arrivals, so delay the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # One plan compiles more classes than the default cache holds, and stages share most of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The explain output is regenerated after every query stage, and the verbose format is slow.
    "spark.sql.ui.explainMode": "simple",
    # Streaming state has one row per offer or shipment and should not have to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs materialize each step, so its shuffle files can be deleted immediately.
    SHUFFLE_CLEANUP_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. Resource sizing is left to the deployment."""
    return SparkSession.builder.appName("shelfward").config(map=_TUNING_CONFIG)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which all executors share and which outlives them.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary
    folder, which is deleted when the process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="shelfward-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
