"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trafficlens.queries import (
    countermeasures,
    estimates,
    flags,
    learning,
    logs,
    networks,
    owners,
    reputation,
    scanners,
    site,
    summaries,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    logs,
    owners,
    traffic,
    summaries,
    reputation,
    flags,
    countermeasures,
    networks,
    site,
    scanners,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
