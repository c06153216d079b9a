"""Built-in queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame and takes its options
as keyword arguments. Queries that write data also accept ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidegust.queries import (
    charts,
    detection,
    events,
    health,
    pages,
    readings,
    runs,
    series,
    streams,
    text,
)

_QUERY_MODULES = (
    detection,
    runs,
    charts,
    events,
    readings,
    series,
    pages,
    text,
    health,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
