"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run ``actions`` in a thread pool and return their results in input order.

    The Spark jobs inherit the caller's job group and tags.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
