"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from depcensus.queries import (
    charts,
    crawling,
    documents,
    graph,
    libraries,
    manifests,
    predictions,
    repositories,
    streams,
    usage,
)

_TOPIC_MODULES = (
    crawling,
    manifests,
    repositories,
    documents,
    usage,
    charts,
    graph,
    libraries,
    predictions,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
