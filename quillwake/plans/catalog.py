"""Registry of named queries."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillwake.plans import (
    activity,
    estimates,
    feed,
    lake,
    mart,
    models,
    networks,
    responses,
    staff,
    steps,
    streams,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    topic,
    lake,
    mart,
    streams,
    activity,
    networks,
    estimates,
    models,
    staff,
    responses,
    steps,
)


def get_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
