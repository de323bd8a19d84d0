"""Run independent Spark actions concurrently, so none waits on another's straggler tasks."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_WORKERS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all ``actions`` to completion, then return their results or raise the first error."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
