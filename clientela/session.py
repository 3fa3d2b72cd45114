"""Spark session creation, temporary config overrides and concurrent execution of independent steps."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from operator import call
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    # Adaptive query execution uses runtime statistics to size partitions, split skewed ones and choose broadcast joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active override in the order it was applied.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_conf_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("clientela").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings for the actions inside the ``with`` block, and restore the previous values on exit.

    Settings are session-wide. When blocks overlap, as in concurrent steps, the most recently entered active block
    takes precedence, and the original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _conf_lock:
        values = _active_overrides.get((spark, name)) or {None: spark.conf.get(name)}
        spark.conf.set(name, value)
        values[token], _active_overrides[spark, name] = value, values
    try:
        yield
    finally:
        with _conf_lock:
            del values[token]
            spark.conf.set(name, next(reversed(values.values())))
            if len(values) == 1:
                del _active_overrides[spark, name]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Useful for independent steps that each run a series of short Spark jobs and would underutilize the cluster alone.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results. If one fails, the others still finish."""
    return map_concurrently(spark, call, steps)
