"""Keep concurrent model fits within the cluster's memory.

Spark ML caches a working copy of the training data for every fit and spills any excess to disk.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Name of the RDD in which a random forest caches rows with their bootstrap counts.
FOREST_CACHE_NAME = "bagged tree points"
SPILL_CHECK_SECONDS = 0.5

CLEANUP_INTERVAL_SECONDS = 5.0
# GC pauses the JVM, so wait at least this multiple of the last pause before triggering it again.
_GC_BACKOFF_FACTOR = 30


def fit_budget(spark: SparkSession) -> int:
    """Return the cache budget in bytes shared by all fits: half of executor storage memory.

    The other half is reserved for the training examples and running tasks.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    # The list includes the driver, which runs tasks only when there are no other executors.
    return median_low(storage_bytes) * max(1, len(storage_bytes) - 1) // 2


class MemorySemaphore:
    """A byte-weighted semaphore. A fit that exceeds the entire budget runs exclusively."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._taken = self._uncleaned = 0

    @contextmanager
    def reserved(self, spark: SparkSession, size: int, budget: int) -> Iterator[None]:
        """Block until ``size`` bytes of the budget are free, then reserve them until exit."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + size <= budget
            )
            self._taken += size
        try:
            yield
        finally:
            with self._changed:
                self._taken -= size
                self._changed.notify_all()
                self._uncleaned += size
                if self._uncleaned > budget // 2:
                    self._uncleaned = 0
                    release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC, since Spark retains the shuffle files of finished fits until one runs."""
    _collect_garbage(spark)


@contextmanager
def sweeping(spark: SparkSession) -> Iterator[None]:
    """Run background shuffle cleanup and cache eviction until exit to free executor disk space."""
    finished = threading.Event()
    threads = [
        threading.Thread(target=cleanup_loop, args=(spark, finished), daemon=True)
        for cleanup_loop in (_shuffle_cleanup_loop, _cache_eviction_loop)
    ]
    for thread in threads:
        thread.start()
    try:
        yield
    finally:
        finished.set()
        for thread in threads:
            thread.join()


def _shuffle_cleanup_loop(spark: SparkSession, finished: threading.Event) -> None:
    """Periodically release unreferenced shuffle files.

    A forest shuffles histograms for each tree level and never rereads them. Without an explicit GC,
    these files and those from repartitioning the input would accumulate until after the fit.
    """
    gc_seconds = 0.0
    while not finished.wait(
        max(CLEANUP_INTERVAL_SECONDS, _GC_BACKOFF_FACTOR * gc_seconds)
    ):
        gc_seconds = _collect_garbage(spark)


def _cache_eviction_loop(spark: SparkSession, finished: threading.Event) -> None:
    """Unpersist a forest's cached RDD as soon as it spills to disk.

    The RDD is many times larger than the input. Bootstrap sampling is seeded, so each tree level
    can recompute it from the training examples without changing the model.
    """
    evicted = []
    while not finished.wait(SPILL_CHECK_SECONDS):
        active_stages = set(spark.sparkContext.statusTracker().getActiveStageIds())
        evicted += [(rdd, active_stages) for rdd in _find_spilled_caches(spark)]
        for rdd, _ in evicted:
            rdd.unpersist(False)
        # Stages that were already running keep caching the RDD, so track it until they finish.
        evicted = [(rdd, stages) for rdd, stages in evicted if stages & active_stages]


def _find_spilled_caches(spark: SparkSession) -> list[JavaObject]:
    jsc = spark.sparkContext._jsc
    rdds = (
        jsc.getPersistentRDDs().get(rdd_info.id())
        for rdd_info in jsc.sc().getRDDStorageInfo()
        if rdd_info.name() == FOREST_CACHE_NAME and _is_on_disk(rdd_info)
    )
    return [rdd for rdd in rdds if rdd is not None]


def _is_on_disk(rdd_info: JavaObject) -> bool:
    return rdd_info.diskSize() > 0


def _collect_garbage(spark: SparkSession) -> float:
    """Trigger a GC in the driver JVM and return its duration in seconds."""
    start = time.monotonic()
    spark._jvm.System.gc()
    return time.monotonic() - start


# Concurrent hyperparameter searches share the cluster, so they use a single semaphore.
MEMORY_SEMAPHORE = MemorySemaphore()
