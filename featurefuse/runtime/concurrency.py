"""Concurrent submission of independent Spark jobs to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run tasks in a thread pool and return their results in submission order.

    ``at_once`` limits the number of concurrent tasks; by default there is no limit. Tasks inherit
    the caller's job group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(tasks))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
