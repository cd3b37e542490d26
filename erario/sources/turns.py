"""Concurrent writes to multiple tables with a fixed commit order."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_PRECEDING_STEPS: ContextVar[tuple[Future, ...]] = ContextVar(
    "earlier_steps", default=()
)


def commit_in_order(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run the steps concurrently so that straggler tasks in one write do not leave the cluster idle.

    A step must not read or write a table that another step writes. Each step commits only after all preceding steps
    have succeeded, so an interruption leaves the tables as if the steps had run sequentially. The first failure is
    raised after all steps have finished.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            context = copy_context()
            context.run(_PRECEDING_STEPS.set, (*_PRECEDING_STEPS.get(), *futures))
            futures.append(
                pool.submit(context.run, inheritable_thread_target(spark)(step))
            )
    for future in futures:
        future.result()


def wait_for_preceding_steps() -> None:
    """Block until the preceding steps finish, propagating any failure. No-op outside `commit_in_order`."""
    for future in _PRECEDING_STEPS.get():
        future.result()
