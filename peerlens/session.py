"""SparkSession setup with tuned default settings, and a helper for running jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings for jobs that write every column of every service line.
WIDE_ROW_SETTINGS = {
    # The JVM never JIT-compiles methods over 8000 bytes. Whole-stage codegen for cleaning a full row exceeds that,
    # and runs many times slower than the separate methods Spark falls back to when this limit is set.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each task sees only a few years or source files, so it can keep a writer open for each and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

DEFAULT_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A build generates several hundred classes. A class evicted from the cache loses its JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
MAX_CONCURRENT_JOBS = 8

# Maps each overridden (session, key) to its original value, followed by the value of each active override.
_active_setting_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("peerlens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session in the same application, copying the config of `spark` and overriding it with `settings`."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings on a session, which may have been created elsewhere.

    Settings are session-wide, so an override stays in effect until the last block using it exits, in any thread:
    a write planned under one setting can fail if it runs under another.
    """
    overrides = []
    try:
        with _settings_lock:
            for key, value in settings.items():
                _active_setting_values.setdefault(
                    (spark, key), [spark.conf.get(key, None)]
                ).append(value)
                overrides.append((key, value))
                _set_or_unset_conf(spark, key, value)
        yield
    finally:
        with _settings_lock:
            for key, value in overrides:
                values = _active_setting_values[spark, key]
                del values[-1 - values[::-1].index(value)]
                if len(values) == 1:
                    del _active_setting_values[spark, key]
                _set_or_unset_conf(spark, key, values[-1])


def _set_or_unset_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if spark.conf.get(key, None) == value:
        return
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that short stages do not leave the cluster idle.

    Results are returned in the order of `jobs`. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
