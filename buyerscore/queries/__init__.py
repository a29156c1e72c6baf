"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Date-dependent queries also take
``run``, and queries that write data take an ``output`` directory. The companion ``_sql`` modules
provide independent reference implementations in DuckDB SQL, which the tests compare against the
Spark results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from buyerscore.queries import (
    benefits,
    customers,
    estimates,
    evaluation,
    features,
    history,
    learning,
    loading,
    monitoring,
    runs,
    scoring,
    streams,
)

MODULES = (
    runs,
    features,
    scoring,
    history,
    monitoring,
    loading,
    benefits,
    customers,
    evaluation,
    estimates,
    learning,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
