"""Run independent writes concurrently so that small jobs use capacity left idle by large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITES = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run the actions in the caller's job group; return their results or raise the first error."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
