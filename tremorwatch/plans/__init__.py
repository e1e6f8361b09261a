"""Predefined queries over a folder of captured tables, using the network's default parameters.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write output use a new
folder under ``spark.checkpoint.dir`` and return the data read back from it.

Most are followed by a ``*_SQL`` constant: a DuckDB reference implementation written for clarity
rather than scale. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.plans import (
    alerts,
    detection,
    events,
    health,
    ingest,
    models,
    reports,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: function
        for module in (
            ingest,
            detection,
            alerts,
            serving,
            reports,
            streams,
            events,
            health,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
