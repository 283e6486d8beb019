"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def start(spark: SparkSession, action: Callable[[], object]) -> Future:
    """Start an action in a new thread that inherits the caller's job group, tags, scheduler pool and scratch scope."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently, wait for all of them and return their results in order."""
    return gather_results([start(spark, action) for action in actions])


def gather_results(futures: list[Future]) -> list:
    """Wait for every future, even if one fails, then return their results or raise the first error."""
    for future in futures:
        future.exception()
    return [future.result() for future in futures]
