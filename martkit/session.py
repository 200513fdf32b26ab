"""Session configuration and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Loads and micro-batches reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Using the JVM's case mappings saves each executor seconds of loading ICU Unicode tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to (original value, number of active overrides).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("martkit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    If several threads override the same setting, the last one to exit restores the original value.
    """
    with _conf_lock:
        for key, value in settings.items():
            original_value, ref_count = _conf_overrides.get((spark, key)) or (
                spark.conf.get(key),
                0,
            )
            _conf_overrides[spark, key] = original_value, ref_count + 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            for key in settings:
                original_value, ref_count = _conf_overrides.pop((spark, key))
                if ref_count > 1:
                    _conf_overrides[spark, key] = original_value, ref_count - 1
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``func`` on each item in its own thread, so that the Spark jobs share the cluster.

    Intended for a small number of items. Results are returned in input order. If a call fails,
    its exception is raised after the others finish, so no writes are still in progress.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def side_by_side(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps with ``run_concurrently`` and return their results in order."""
    return run_concurrently(spark, lambda step: step(), steps)
