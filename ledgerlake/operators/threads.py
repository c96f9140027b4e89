"""Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


@contextmanager
def side_by_side() -> Iterator[Callable[..., Future]]:
    """Yield a thread pool's ``submit(action, *args)``. On exit, wait for all actions and raise the first failure.

    Actions inherit the caller's job group and scheduler pool, so cancelling the caller cancels them.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_THREADS) as pool:

        def submit(action: Callable, *args) -> Future:
            futures.append(
                pool.submit(
                    inheritable_thread_target(SparkSession.active())(action), *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
