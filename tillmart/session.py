"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Results do not depend on these settings, so any session can be used.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would defeat AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load generates several hundred classes, and the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so they can reuse the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 16

_override_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("tillmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes overrides so each restores the original values."""
    with _override_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``job(*args)`` to a thread pool. Wait for all jobs to finish on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit(job: Callable, *args: object) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), *args
            )

        yield submit


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for each item, so small tables can use the cores that large ones leave idle.

    Results are returned in the order of ``items``. The first failure is raised after all jobs have finished.
    """
    with job_pool(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]
