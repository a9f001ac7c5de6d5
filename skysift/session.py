"""Helpers for creating sessions and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "skysift") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also works without them."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext, copying the SQL config and applying overrides."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | dict(overrides)).items():
        session.conf.set(key, value)
    return session


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action``, which starts Spark jobs, on each item and return the results in order.

    Running concurrently uses the cores left idle during a job's final tasks and query planning.
    The jobs inherit the caller's job group, tags and scheduler pool.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
