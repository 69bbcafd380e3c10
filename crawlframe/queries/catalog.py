"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlframe.queries import (
    cdx,
    curation,
    features,
    graph,
    index_reports,
    pages,
    quality,
    selection,
    streams,
    topics,
    trends,
)

_MODULES = (
    selection,
    cdx,
    index_reports,
    pages,
    curation,
    quality,
    features,
    topics,
    graph,
    trends,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}
