"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SCAN_BATCH = "spark.sql.parquet.columnarReaderBatchSize"
_ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# These settings affect only performance and memory use, not results.
TUNING_CONFIG = {
    # Payment tables have hundreds of columns. Small batches let all column vectors fit in the CPU cache.
    _SCAN_BATCH: "256",
    # Shuffled text and counts compress well but are costly to process, so coalesce partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
}


def build_session(app_name: str) -> SparkSession:
    """The session of a command-line job. Master, memory and ``spark.checkpoint.dir`` come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=TUNING_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already explicitly set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def handling_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Prefer small batches and, when build-side partitions are small, hash joins to avoid sorting wide rows.

    Generated methods are capped at 8,000 bytes, the JVM's limit for JIT compilation.
    """
    settings = {
        _SCAN_BATCH: TUNING_CONFIG[_SCAN_BATCH],
        _ARROW_BATCH: "4MB",
        _HASH_JOIN_LIMIT: "64MB",
        _METHOD_LIMIT: "8000",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(preferring(spark, key, value))
        yield


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently, overlapping their stages to improve executor utilization."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]
