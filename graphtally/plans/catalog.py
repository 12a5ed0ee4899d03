"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from graphtally.plans import (
    links,
    peers,
    predictions,
    ranking,
    rings,
    selection,
    versions,
    votes,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (
            links,
            ranking,
            peers,
            selection,
            rings,
            votes,
            versions,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
