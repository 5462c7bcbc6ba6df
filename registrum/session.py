"""SparkSession setup, library configuration and concurrent execution of Spark actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

HOT_KEY_THRESHOLD_CONF = "spark.registrum.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 20_000
MAX_CONCURRENT_JOBS = 8

_PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile a larger method, and parsing a full CSV delivery would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_ROWS_PER_TASK = 500_000
_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for these jobs. If `master` is omitted, spark-submit provides it.

    Applies two query planning defaults tuned for the jobs, unless they are already configured.
    """
    builder = SparkSession.builder.appName("registrum").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in _PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_sized_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Clone the session, tuned to keep partitions small when grouping `row_count` rows by key.

    Spark sizes partitions by compressed bytes and caps their number per shuffle, but keys take
    over ten times that space in a hash table. Settings that already give smaller partitions are
    preserved, and `spark` itself is not modified.
    """
    session = spark.newSession()
    settings = spark.conf.getAll
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, max_bytes in _BYTES_PER_TASK.items():
        settings[key] = str(
            min(parse_bytes(settings.get(key, str(max_bytes))), max_bytes)
        )
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(row_count / _ROWS_PER_TASK)
    )
    settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    if (
        initial_partitions_key := "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    ) in settings:
        settings[initial_partitions_key] = str(
            max(int(settings[initial_partitions_key]), num_partitions)
        )
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle.

    Results are yielded in input order. An exception is raised when its item's result is reached.
    """
    items = list(items)
    if len(items) < 2:
        yield from map(action, items)
        return
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item: each thread needs its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for future in futures:
            yield future.result()
