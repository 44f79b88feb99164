"""Run independent Spark actions and file system calls concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> tuple:
    """Run Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)


def map_concurrently(func: Callable[[str], object], names: Sequence[str]) -> list:
    """Apply a file system call to each name, using a thread pool because these calls are I/O-bound."""
    if len(names) < 2:
        return list(map(func, names))
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, names))
