"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from passagework.queries import (
    answers,
    documents,
    indexes,
    learning,
    model_functions,
    prompting,
    reviews,
    search,
    web,
)

_MODULES = (
    web,
    documents,
    indexes,
    search,
    answers,
    prompting,
    model_functions,
    reviews,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
