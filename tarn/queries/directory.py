"""Registry of the predefined queries, for lookup by name at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarn.queries import (
    features,
    ingest,
    layers,
    logs,
    models,
    monitoring,
    privacy,
    quality,
    storage,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    ingest,
    layers,
    quality,
    text,
    features,
    models,
    privacy,
    monitoring,
    storage,
    logs,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
