"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gleanery.plans import (
    community,
    economy,
    fetching,
    forum_pages,
    mobility,
    profiling,
    quality,
    sales,
    table_changes,
    text,
    threads,
    tracking,
)

_QUERY_MODULES = (
    forum_pages,
    tracking,
    threads,
    fetching,
    economy,
    mobility,
    profiling,
    community,
    text,
    sales,
    table_changes,
    quality,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, in definition order."""
    return {
        name: Query(
            func,
            func.__doc__.splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and name[0] != "_"
    }
