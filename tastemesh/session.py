"""Spark session setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on user or item IDs rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions fit within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming queries never drop late data, so their state is unbounded and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A job runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active `releasing_shuffles` contexts and the original config value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def build_session(
    app_name: str = "tastemesh",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the library defaults, overridden by `settings`.

    Local sessions default to one shuffle partition per core.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as the write finishes.

    Otherwise they remain until the JVM garbage-collects their plan, so a long pipeline needs disk
    space for all its shuffles at once. Contexts may overlap; the last to exit restores the setting.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


class ActionPool(ThreadPoolExecutor):
    """Thread pool for Spark actions that propagates the caller's job group and scratch scope."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self.spark = spark

    def start(self, action: Callable[[], T]) -> Future[T]:
        return self.submit(
            copy_context().run, inheritable_thread_target(self.spark)(action)
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising.
    """
    with ActionPool(spark) as pool:
        futures = [pool.start(action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable[K], action: Callable[[K], T]
) -> dict[K, T]:
    """Apply `action` to each key using `run_concurrently` and return the results by key."""
    actions = {key: partial(action, key) for key in keys}
    return dict(zip(actions, run_concurrently(spark, actions.values()), strict=True))
