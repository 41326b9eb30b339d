"""Run independent Spark jobs concurrently so that straggler tasks do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import Future
from contextvars import copy_context
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in threads that share the caller's job group and scratch scope.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    futures = [Future() for _ in actions]
    threads = [
        InheritableThread(
            copy_context().run, args=(_resolve_future, *pair), session=spark
        )
        for pair in zip(actions, futures)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]


def _resolve_future(action: Callable[[], Any], outcome: Future) -> None:
    try:
        outcome.set_result(action())
    except BaseException as error:
        outcome.set_exception(error)


class locked_cached_property(cached_property):
    """A thread-safe cached property: one thread computes the value while the others block."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
