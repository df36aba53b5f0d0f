"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skylag.queries import (
    experiments,
    features,
    feeds,
    loads,
    quality,
    reports,
    streams,
    tracks,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Collect the public functions in the query modules that are annotated to return a DataFrame."""
    return {
        name: function
        for module in (
            feeds,
            quality,
            weather,
            features,
            tracks,
            reports,
            loads,
            experiments,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }
