"""Helpers for working with the caller's Spark session."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently and return the results in input order.

    This lets independent writes share the cluster instead of each waiting for the previous
    write's last task. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before any AQE coalescing."""
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    initial_num = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if initial_num and all(spark.conf.get(key).lower() == "true" for key in aqe_keys):
        return int(initial_num)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` (total file size for a stored table)."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** " kmgtp".index(unit)
