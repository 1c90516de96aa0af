"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewloom.queries import (
    audits,
    cleaning,
    insights,
    models,
    pairs,
    products,
    profiles,
    tagging,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        cleaning,
        tagging,
        products,
        pairs,
        training,
        profiles,
        audits,
        insights,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
