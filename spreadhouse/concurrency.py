"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool so small tables do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
