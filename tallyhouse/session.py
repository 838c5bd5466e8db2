"""Spark session builders with settings tuned for the jobs. The settings do not affect results."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12

SETTINGS = {
    "spark.ui.enabled": "false",
    # A load reuses more distinct plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults only: cluster and user settings take precedence.
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One series can dominate the landing table; splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Landing rows compress to about three bytes on disk, so even small partitions hold enough rows for a task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn640m -XX:MetaspaceSize=384m",
    # By default every sort and hash table allocates a page of at least 32 MB, regardless of row count.
    "spark.buffer.pageSize": "2m",
}


def create_cluster_session() -> SparkSession:
    """Create a session that takes its master and resources from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("tallyhouse").config(map=SETTINGS).getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for name, value in TUNING_SETTINGS.items():
        spark.conf.set(name, submit_conf.get(name, value))
    return spark


def create_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        **SETTINGS,
        **TUNING_SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.appName("tallyhouse").master(f"local[{cores}]")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    The actions inherit the caller's job group, tags and scratch directory. All finish before this returns or raises.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
