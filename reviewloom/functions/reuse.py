"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Expression = TypeVar("Expression")


def built_once(build: Callable[..., Expression]) -> Callable[..., Expression]:
    """Memoize a column expression builder per SparkContext. Its arguments must be hashable.

    Building a large expression takes thousands of JVM calls, and a stream needs the same ones in
    every micro-batch. Columns are immutable and hold no data, so they are safe to share.
    """

    @lru_cache
    def cached_build(_context: SparkContext, *args) -> Expression:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Expression:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
