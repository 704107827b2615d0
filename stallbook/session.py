"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock, RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

BLOCK_ROWS = "spark.stallbook.blockRows"
DEFAULT_BLOCK_ROWS = 65_536
SMALL_BROADCAST = "spark.stallbook.smallBroadcastBytes"
DEFAULT_SMALL_BROADCAST = "512k"
CONCURRENT_ACTIONS = 8

_DEFAULTING = RLock()
_THRESHOLD_LOCK = Lock()
_BROADCAST_THRESHOLDS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)
_FORCE_OPTIMIZE_SKEWED_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression dominates the cost of building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code: jobs run many short queries with similar plans, and streams run them in cloned sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Per session: the number of active small_broadcasts contexts, and the settings to restore when the last one exits.
_open_blocks: Counter[SparkSession] = Counter()
_original_thresholds: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library defaults; ``master`` is left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("stallbook").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution split skewed join partitions even if that adds a shuffle.

    Without this, a join followed by a join or aggregation on the same key processes a skewed key in a
    single task. An explicit session setting is not overridden.
    """
    if spark.conf.get(_FORCE_OPTIMIZE_SKEWED_JOIN, None) is None:
        spark.conf.set(_FORCE_OPTIMIZE_SKEWED_JOIN, "true")


@contextmanager
def defaulting(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to unset session config keys. Only one thread can enter at a time."""
    with _DEFAULTING:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast thresholds at ``spark.stallbook.smallBroadcastBytes`` for join-heavy code.

    Spark evaluates each join independently, using compressed sizes. Across dozens of joins, the broadcasts add up to
    several copies of the data passing through the driver. Hints and lower thresholds still apply. Contexts may overlap
    in any order; the original session settings are restored when the last one exits.
    """
    with _THRESHOLD_LOCK:
        if not _open_blocks[spark]:
            _original_thresholds[spark] = _lower_thresholds(spark)
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _THRESHOLD_LOCK:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                _restore_settings(spark, _original_thresholds.pop(spark))


def _lower_thresholds(spark: SparkSession) -> dict[str, str | None]:
    """Lower the broadcast thresholds that exceed the limit and return their previous values (None if unset)."""
    limit = spark.conf.get(SMALL_BROADCAST, DEFAULT_SMALL_BROADCAST)
    thresholds = {key: spark.conf.get(key) for key in _BROADCAST_THRESHOLDS}
    keys_to_lower = [
        key
        for key, size in thresholds.items()
        if size and _parse_bytes(spark, size) > _parse_bytes(spark, limit)
    ]
    previous_settings = {key: spark.conf.get(key, None) for key in keys_to_lower}
    for key in keys_to_lower:
        spark.conf.set(key, limit)
    return previous_settings


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(spark: SparkSession, size: str) -> int:
    return (
        -1
        if size.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    )


def get_rows_per_block(spark: SparkSession) -> int:
    """Return the block size, in rows, used to split skewed groups. Smaller groups are never split."""
    return int(spark.conf.get(BLOCK_ROWS, str(DEFAULT_BLOCK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If any action fails, the first exception is raised only after all actions have finished, so no writes
    are in progress while the caller cleans up.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
