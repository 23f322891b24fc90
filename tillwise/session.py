"""Spark session setup and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site costs about ten JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works on any other session."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the ``with`` block keep the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the input already has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order, or raise the first exception.

    Fitting a model runs many short jobs in sequence, so a single fit leaves most executors idle.
    """
    inherit_job_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(action: Callable[[Any], Any], items: Iterable[Any]) -> list[Any]:
    """Apply ``action`` to a small number of items concurrently, using one thread per item."""
    return run_concurrently(*[partial(action, item) for item in items])


def once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Wrap ``action`` to run only once. Later callers in any thread wait for it and get the same result or exception."""
    lock, future = Lock(), Future()

    def wrapper() -> Any:
        if lock.acquire(blocking=False):
            try:
                future.set_result(action())
            except BaseException as exc:
                future.set_exception(exc)
                raise
        return future.result()

    return wrapper
