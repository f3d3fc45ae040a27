"""Registry of all named queries, used by the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlytics.queries import (
    activity,
    estimates,
    features,
    hashtags,
    labels,
    models,
    network,
    places,
    preparation,
    reports,
)

_MODULES = (
    preparation,
    reports,
    activity,
    places,
    hashtags,
    network,
    estimates,
    labels,
    features,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and function.__annotations__["return"] == "DataFrame"
    and not name.startswith("_")
}
