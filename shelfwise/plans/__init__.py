"""Named queries over a data directory. Each is a function of ``(spark, data_dir)``.

A query passes the directory's tables to an operator or a job. Jobs that read CSV receive the table
in that format. Jobs write to shared scratch space unless the query is given an ``output``
directory. When rerun with the same directory, incremental jobs and streams resume from its state.

Each module has a companion ``<module>_sql`` that defines the exact expected results in DuckDB SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import (
    discovery,
    evaluation,
    preparation,
    scoring,
    serving,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (preparation, training, scoring, evaluation, serving, discovery, streams)


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
