"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # An overflowing sum must fail the job instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # Joins use no broadcast hints. Spark broadcasts a side only after checking its size, and
    # otherwise shuffles and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # High-precision decimals are cheap to shuffle but expensive to sum, so prefer small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single report generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap the batch size: Python workers hold batches off-heap, and text rows can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Streams never drop late data, so they retain state for every key. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    settings = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("stockledger").config(map=settings).getOrCreate()
    )


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-modifiable settings to an existing session."""
    for name, value in SETTINGS.items():
        if spark.conf.isModifiable(name):
            spark.conf.set(name, value)
    return spark


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Run one Spark job per item concurrently, so small tables don't wait for large ones.

    ``max_workers`` optionally limits concurrency. All jobs finish before this function returns or
    raises. Each inherits the caller's job group and tags, so cancelling the caller cancels them
    too.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
