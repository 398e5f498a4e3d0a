"""Spark session configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8

OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These settings only affect performance and cleanup; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    # A task writes a few partitions per yearly file. Keeping a writer open for each avoids a sort.
    OPEN_WRITERS_SETTING: "32",
    # Late reports create many small files. At the default 4 MB open cost, large files get packed into too few tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Per-group sets and sketches are small, so the hash table can hold far more than the default 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # State for running totals never expires, so store it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "blotterlake") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, leaving master, catalog and sizing to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers unless the session already configures them.

    By default a task sorts its rows by partition before writing, buffering them uncompressed or spilling to disk.
    The setting does not affect results. It is not reset, because the session may have other writes in progress.
    """
    if spark.conf.get(OPEN_WRITERS_SETTING, None) is None:
        spark.conf.set(OPEN_WRITERS_SETTING, RECOMMENDED_SETTINGS[OPEN_WRITERS_SETTING])


@contextmanager
def side_by_side(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[dict[Item, Future[Result]]]:
    """Run ``work`` concurrently for each item, so that one job's stragglers do not leave the cluster idle.

    Threads inherit the caller's job group and scheduler pool. Exiting the context waits for all of them.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        yield {
            item: pool.submit(inheritable_thread_target(spark)(work), item)
            for item in items
        }
