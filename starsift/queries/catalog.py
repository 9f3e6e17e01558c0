"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    collection,
    keywords,
    monitoring,
    products,
    streams,
    summaries,
    uploads,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    uploads,
    keywords,
    summaries,
    monitoring,
    streams,
    vocabulary,
    products,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
