"""Helpers for controlling job concurrency and task parallelism."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Target rows per task: small enough to sort or aggregate in memory.
TASK_ROWS = 1_000_000
# For inputs whose row count is not known up front. A sales row takes about five bytes in Parquet.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}
# A high open cost stops Spark from packing files together, so they can be spread evenly over tasks.
FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1g"}
_FILES_PER_TASK = 16

_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def run_concurrently(*steps: Callable[[], Any], max_workers: int = 5) -> list[Any]:
    """Run the steps concurrently, in the caller's job group, and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def coalesce_scan(rows: DataFrame, file_count: int) -> DataFrame:
    """Coalesce a scan of about ``file_count`` files to several per task, balanced across cores.

    Starting a Python task can take as long as processing a small file.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(cores * math.ceil(file_count / _FILES_PER_TASK / cores))


def with_parallelism(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Temporarily set the session's shuffle and minimum scan partition counts to ``tasks``."""
    return with_settings(spark, {_SHUFFLE_TASKS: tasks, _SCAN_TASKS: tasks})


def with_parallelism_for_rows(rows: DataFrame) -> AbstractContextManager[None]:
    """Like ``with_parallelism``, with at least one task per ``TASK_ROWS`` rows.

    Spark splits files by size, which can give a task tens of millions of compressed rows.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(rows.count() / TASK_ROWS)
    cores = spark.sparkContext.defaultParallelism
    conf_keys = (_SHUFFLE_TASKS, _SCAN_TASKS)
    keys_to_raise = [
        key for key in conf_keys if int(spark.conf.get(key) or cores) < min_partitions
    ]
    return with_settings(spark, dict.fromkeys(keys_to_raise, min_partitions))


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit.

    Keys already at the requested value are skipped, so identical overrides may overlap in threads.
    """
    current = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in current.items() if value != str(settings[key])
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
