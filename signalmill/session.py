"""Helpers for creating Spark sessions and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance and housekeeping settings. None of them affects query results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streams accept arbitrarily late events, so their state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, unless overridden by the cluster config or ``conf``.

    Omit ``master`` under ``spark-submit``, which sets it itself.
    """
    # The settings from ``spark-submit`` and ``spark-defaults.conf`` can only be read once the JVM is up.
    SparkContext._ensure_initialized()
    cluster_conf = SparkConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_CONF.items()
        if not cluster_conf.contains(key)
    }
    builder = SparkSession.builder.appName("signalmill").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same context and settings, overridden by ``conf``. ``spark`` is not modified."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``conf`` to the session, restoring the previous values on exit."""
    previous_conf = {
        key: old_value
        for key, value in conf.items()
        if (old_value := spark.conf.get(key)) != value
    }
    for key in previous_conf:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key, old_value in previous_conf.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``actions``. If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
